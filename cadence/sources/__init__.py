"""Readers for the service's inputs: the given Parquet tables, raw JSON and CSV files and file listings."""
