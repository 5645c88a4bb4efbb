"""Commerce analytics: sales, fulfilment times and order attribution."""
