"""Batch jobs that write tables: full refreshes, initial loads and incremental updates."""
