"""Readers and writers: Parquet tables, CSV and TSV corpora, uploaded files, model tables."""
