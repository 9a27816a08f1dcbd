"""Versioned Parquet table store with atomic multi-table commits."""
