"""Output storage: Parquet directories with idempotent writes, and scratch space."""
