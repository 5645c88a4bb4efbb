"""DuckDB reference queries for the feature tables."""

from clickmill.plans.cleaning.sql import cleaned

CHURN_FEATURES = f"""
SELECT user_id, starts_with(user_id, 'fake_id_') AS synthetic, count(*) AS events,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(*) FILTER (event_type = 'cancel') AS cancels,
    count(DISTINCT session_id) AS sessions, count(DISTINCT created_at::DATE) AS active_days,
    (DATE '2024-02-26' - max(created_at)::DATE)::INT AS days_since_last
FROM {cleaned("web_events")} WHERE user_id IS NOT NULL GROUP BY user_id
"""
