"""Column expressions for hashtag extraction, tokenization and time bucketing."""
