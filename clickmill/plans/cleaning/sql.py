"""DuckDB reference queries for the cleaning jobs."""

from clickmill.plans.identity.sql import MIXED_SESSIONS, SINGLE_BATCH_EVENTS, imputed
from clickmill.plans.sql_parts import (
    EVENT_COLUMNS_SQL,
    VALID_SOURCE_PREDICATE,
    VALID_TYPE_PREDICATE,
    ascending,
    null_counts_sql,
)
from clickmill.schemas import EVENT_COLUMNS, EVENT_TYPES, TRAFFIC_SOURCES


def _batches_to_clean(events: str) -> str:
    return f"(SELECT batch_date FROM {events} WHERE user_id IS NULL)"


def _deduplicated_sql(events: str, preprocessed_events: str) -> str:
    return f"""(
        SELECT DISTINCT ON (batch_date, id, user_id) {EVENT_COLUMNS_SQL}, batch_date
        FROM {imputed(preprocessed_events)} WHERE batch_date IN {_batches_to_clean(events)}
        ORDER BY {ascending(*EVENT_COLUMNS)}
    )"""


def cleaned(events: str, preprocessed_events: str | None = None) -> str:
    """Build a subquery that returns the cleaned batches.

    ``preprocessed_events`` is ``events`` with a mixed-session policy applied.
    """
    return f"""(
        SELECT * FROM {_deduplicated_sql(events, preprocessed_events or events)}
        WHERE {VALID_SOURCE_PREDICATE} AND {VALID_TYPE_PREDICATE}
        UNION ALL
        SELECT {EVENT_COLUMNS_SQL}, batch_date FROM {events}
        WHERE batch_date NOT IN {_batches_to_clean(events)}
    )"""


def always_cleaned_sql(events: str) -> str:
    """Build a subquery like ``cleaned`` that cleans every batch, with no passthrough."""
    all_batches = f"(SELECT batch_date, NULL AS user_id FROM {events})"
    return f"(FROM {_deduplicated_sql(all_batches, events)} WHERE {VALID_SOURCE_PREDICATE} AND {VALID_TYPE_PREDICATE})"


CLEAN_EVENTS = f"SELECT {EVENT_COLUMNS_SQL} FROM {cleaned(SINGLE_BATCH_EVENTS)}"

_EVENTS_WITHOUT_MIXED_SESSIONS = f"(SELECT * FROM {SINGLE_BATCH_EVENTS} ANTI JOIN ({MIXED_SESSIONS}) USING (session_id))"

CLEAN_EVENTS_GUARDED = f"SELECT {EVENT_COLUMNS_SQL} FROM {cleaned(SINGLE_BATCH_EVENTS, _EVENTS_WITHOUT_MIXED_SESSIONS)}"

CLEAN_EVENTS_BY_DAY = f"SELECT * FROM {cleaned('web_events')}"

CLEAN_EVENTS_PASSTHROUGH = f"""
SELECT * FROM web_events WHERE batch_date NOT IN {_batches_to_clean("web_events")}
"""

REPAIR_EVENT_SPELLING = rf"""
SELECT * EXCLUDE (u, s, src, kind)
    REPLACE (u AS user_id, s AS session_id, src AS traffic_source, kind AS event_type),
    concat_ws(',', if(u <> e.user_id, 'user_id', NULL), if(s <> e.session_id, 'session_id', NULL),
        if(src <> e.traffic_source, 'traffic_source', NULL),
        if(kind <> e.event_type, 'event_type', NULL)) AS repaired
FROM (
    SELECT *,
        if(trim(user_id) ~ '\d+(\.0+)?', split_part(trim(user_id), '.', 1), user_id) AS u,
        if(length(session_id) = 36 AND try_cast(session_id AS UUID) IS NOT NULL,
            lower(session_id), session_id) AS s,
        coalesce([v FOR v IN {list(TRAFFIC_SOURCES)} IF trim(traffic_source) ILIKE v][1],
            traffic_source) AS src,
        coalesce([v FOR v IN {list(EVENT_TYPES)} IF trim(event_type) ILIKE v][1], event_type) kind
    FROM web_events
) e
"""

DEDUPE_BY_KEY = f"""
SELECT DISTINCT ON (id, user_id) * FROM web_events
ORDER BY {ascending(*EVENT_COLUMNS, "batch_date")}
"""

FILTER_ALLOWED_VALUES = f"SELECT * FROM web_events WHERE {VALID_SOURCE_PREDICATE} AND {VALID_TYPE_PREDICATE}"

RERUN_BATCH_OVERWRITE = f"""
SELECT batch_date, nullif(event_type, '') AS event_type, count(*) AS row_count,
    count(DISTINCT session_id) AS sessions
FROM web_events WHERE {VALID_TYPE_PREDICATE} OR batch_date < (SELECT max(batch_date) FROM web_events)
GROUP BY 1, 2
"""

RUN_METRICS = f"""
WITH raw AS {null_counts_sql("web_events", "batch_date")},
kept AS {null_counts_sql(cleaned("web_events"), "batch_date")},
stages AS (
    SELECT 'raw' AS stage, * FROM raw
    UNION ALL
    SELECT 'cleaned', batch_date, column_name, coalesce(kept.null_count, 0),
        coalesce(kept.row_count, 0)
    FROM raw LEFT JOIN kept USING (batch_date, column_name)
)
SELECT batch_date, stage, 'null_count' AS metric, column_name, null_count AS value FROM stages
UNION
SELECT batch_date, stage, 'row_count', NULL, row_count FROM stages
"""

CLEANING_RECONCILIATION = f"""
WITH delivered AS (SELECT batch_date, count(*) AS rows_in FROM web_events GROUP BY 1),
checked AS (
    SELECT batch_date, count(*) AS winners, count(*) FILTER (NOT {VALID_SOURCE_PREDICATE}) AS sources,
        count(*) FILTER ({VALID_SOURCE_PREDICATE} AND NOT {VALID_TYPE_PREDICATE}) AS types
    FROM {_deduplicated_sql("web_events", "web_events")} GROUP BY 1
), written AS (SELECT batch_date, count(*) AS n FROM {cleaned("web_events")} GROUP BY 1)
SELECT batch_date, rows_in, coalesce(rows_in - winners, 0) AS duplicates,
    coalesce(sources, 0) AS bad_source, coalesce(types, 0) AS bad_type, coalesce(n, 0) AS rows_out
FROM delivered LEFT JOIN checked USING (batch_date) LEFT JOIN written USING (batch_date)
"""
