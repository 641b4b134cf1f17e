"""Streaming jobs that report popular hashtags over sliding windows."""
