"""Readers and writers for Parquet extracts, CSV files, databases and the storage layers."""
