"""Readers and writers: Parquet tables, a versioned table store and CSV files."""
