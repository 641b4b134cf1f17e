"""Keyword list coverage and suggestions."""
