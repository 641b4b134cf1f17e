"""Topic log archiving, and monitoring of its producers and consumers."""
