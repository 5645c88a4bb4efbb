"""Batch jobs and reports, with one package per domain.

In each package, ``queries`` runs the domain's transformations on a directory of tables, and
``sql`` holds the equivalent DuckDB queries that the tests use as a reference.
"""
