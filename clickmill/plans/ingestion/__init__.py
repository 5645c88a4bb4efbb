"""Ingest CSV files into published batches and validate the source files."""
