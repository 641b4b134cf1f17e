"""Tokenization, seekable storage of token ids, and token count tracking."""
