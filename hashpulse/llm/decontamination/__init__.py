"""Detect documents that contain benchmark items, even when the sentences are reordered."""
