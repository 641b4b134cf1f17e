"""Structured Streaming building blocks shared by the long-running jobs."""
