"""Readers and writers for Parquet folders, catalog tables, CSV files and relational databases."""
