"""Readers and writers: Parquet tables, uploaded CSV and JSON files, exports and stored tables."""
