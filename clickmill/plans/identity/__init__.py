"""Identity resolution: synthetic users, mixed sessions and evidence-based session linking."""
