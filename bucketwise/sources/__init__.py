"""Readers: Parquet tables, landing CSV drops, CSV and text files, catalog tables."""
