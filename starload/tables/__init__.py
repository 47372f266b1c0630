"""Parquet lake tables with single-commit overwrites, merges by key and catalog registration."""
