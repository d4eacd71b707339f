"""Readers and parsers for the raw inputs: Parquet tables, JSON bodies, CSV and text lines."""
