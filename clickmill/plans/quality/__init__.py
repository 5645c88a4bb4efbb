"""Data quality audits for events and the store's users, orders and products."""
