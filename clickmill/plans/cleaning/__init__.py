"""Event batch cleaning, publishing and row count reconciliation."""
