"""Readers and writers: Parquet tables, landed API pages, CSV extracts."""
