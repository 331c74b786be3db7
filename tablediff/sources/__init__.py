"""Resolving inputs: catalog tables, Parquet folders and streams."""
