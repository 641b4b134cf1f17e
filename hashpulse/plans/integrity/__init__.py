"""Detection of trends that are manipulated or driven by a single post."""
