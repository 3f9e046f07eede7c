"""Readers and writers: declared schemas, Parquet folders, CSV exports, databases and page files."""
