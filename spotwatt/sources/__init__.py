"""Readers and writers for the web API, topics, Parquet tables and SQL databases."""
