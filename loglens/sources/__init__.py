"""Readers and writers: Parquet, text, JSON, delimited files, catalog tables and JDBC."""
