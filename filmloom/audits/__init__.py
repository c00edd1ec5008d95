"""Read-only data quality reports over a directory of landed tables."""
