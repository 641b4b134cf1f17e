"""Hashtag rankings over historical data."""
