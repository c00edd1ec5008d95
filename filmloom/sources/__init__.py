"""Data sources and sinks: files, Parquet tables and SQL databases."""
