"""Spark jobs that ingest, clean, audit and analyse a web store's clickstream."""

__version__ = "0.1.0"
