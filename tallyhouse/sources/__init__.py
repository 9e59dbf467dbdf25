"""Readers and writers for Parquet, delimited text, JDBC and HTTP."""
