"""Readers and stored layers: landed responses, keyword dictionary, Parquet tables, JSON records."""
