"""Features and Spark ML models for churn, purchases, customer segments and anonymous visitors."""
