"""Ingestion of raw lines, bytes and text into posts and tags."""
