"""Hashtag trend analysis: growth, persistence and decay."""
