"""Batch and streaming analytics for trending hashtags in short posts, built on PySpark."""
