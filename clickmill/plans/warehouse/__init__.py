"""Persistent warehouse tables: event history, current orders, staging models and marts."""
