"""Readers and writers for CSV feeds, Parquet tables, the warehouse and shared scratch space."""
