"""DuckDB reference queries for the behaviour reports."""

from clickmill.plans.sql_parts import (
    VALID_SOURCE_PREDICATE,
    VALID_TYPE_PREDICATE,
    ascending,
    days,
)


def _first(name: str) -> str:
    return f"first({name} ORDER BY sequence_number NULLS LAST, {name}) FILTER ({name} IS NOT NULL)"


SESSION_TIMELINE = f"""
SELECT session_id, row_number() OVER w AS position, sequence_number, id, created_at, user_id,
    event_type, uri, (epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 1e6 AS gap_seconds
FROM web_events WHERE session_id IS NOT NULL
WINDOW w AS (
    PARTITION BY session_id
    ORDER BY {ascending("sequence_number", "id", "created_at", "user_id", "event_type", "uri")}
)
"""

SESSION_SUMMARY = f"""
SELECT session_id, {_first("e.user_id")} AS user_id, {_first("e.traffic_source")} AS traffic_source,
    {_first("uri")} AS landing_uri, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(DISTINCT id) AS events,
    count(DISTINCT id) FILTER (event_type = 'product') AS product_views,
    count(DISTINCT id) FILTER (event_type = 'cart') AS carts,
    count(DISTINCT id) FILTER (event_type = 'purchase') AS purchases
FROM web_events e WHERE session_id IS NOT NULL GROUP BY session_id
"""

PURCHASE_FUNNEL = f"""
WITH views AS (
    SELECT *, min(sequence_number) FILTER (event_type = 'product')
        OVER (PARTITION BY session_id) AS viewed_at
    FROM web_events WHERE session_id IS NOT NULL AND sequence_number IS NOT NULL AND {VALID_SOURCE_PREDICATE}
), carts AS (
    SELECT *, min(sequence_number) FILTER (event_type = 'cart' AND sequence_number > viewed_at)
        OVER (PARTITION BY session_id) AS carted_at
    FROM views
), visits AS (
    SELECT {_first("traffic_source")} AS source, count(user_id) > 0 AS identified,
        min(viewed_at) AS v, min(carted_at) AS c,
        min(sequence_number) FILTER (event_type = 'purchase' AND sequence_number > carted_at) AS p
    FROM carts GROUP BY session_id
)
SELECT source AS traffic_source, identified, count(*) AS sessions, count(v) AS viewed,
    count(c) AS carted, count(p) AS purchased, purchased / sessions AS conversion
FROM visits GROUP BY 1, 2
"""

PAGE_TRANSITIONS = f"""
SELECT from_type, to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM (
    SELECT min(event_type) AS from_type, lead(from_type, 1, 'exit')
        OVER (PARTITION BY session_id ORDER BY sequence_number) AS to_type
    FROM web_events WHERE session_id IS NOT NULL AND sequence_number IS NOT NULL AND {VALID_TYPE_PREDICATE}
    GROUP BY session_id, sequence_number
) GROUP BY 1, 2
"""

PAGE_PURCHASE_PROBABILITY = """
WITH RECURSIVE steps AS (
    SELECT min(split_part(uri, '?', 1)) AS page,
        lead(page) OVER (PARTITION BY session_id ORDER BY sequence_number) AS onward
    FROM web_events WHERE session_id IS NOT NULL AND sequence_number IS NOT NULL AND uri IS NOT NULL
    GROUP BY session_id, sequence_number
), pages AS (SELECT page, count(*) AS visits FROM steps GROUP BY page),
arrivals(moves, page, chance) AS (
    SELECT 0, '/purchase', 1::DOUBLE
    UNION ALL
    SELECT moves + 1, s.page, sum(chance / visits)
    FROM arrivals a JOIN steps s ON s.onward = a.page JOIN pages p ON p.page = s.page
    WHERE moves < 10 AND s.page <> '/purchase' GROUP BY 1, 2
)
SELECT page, visits, coalesce(sum(chance), 0) AS probability
FROM pages LEFT JOIN arrivals USING (page) GROUP BY 1, 2
"""

ROLLING_ACTIVE_USERS = f"""
SELECT day, count(DISTINCT user_id) FILTER (day = active) AS users_1d,
    count(DISTINCT user_id) FILTER (day - active < 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM {days("2024-01-15", "2024-02-25")}
LEFT JOIN (SELECT DISTINCT user_id, created_at::DATE AS active FROM web_events)
    ON active BETWEEN day - 27 AND day
GROUP BY day
"""

WEEKLY_RETENTION = """
WITH weeks AS (
    SELECT user_id, date_trunc('week', created_at)::DATE AS active,
        min(active) OVER (PARTITION BY user_id) AS cohort_week
    FROM web_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY 1)
SELECT cohort_week, ((active - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 4
"""
