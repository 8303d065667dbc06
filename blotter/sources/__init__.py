"""Readers and writers for Parquet tables, CSV exports and tables that support upserts."""
