"""Data sources: typed Parquet tables and raw delimited files."""
