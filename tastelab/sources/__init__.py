"""Readers and writers for Parquet, CSV, raw JSON responses and versioned tables."""
