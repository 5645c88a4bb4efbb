"""DuckDB reference queries for the identity reports."""

from clickmill.plans.sql_parts import EVENT_COLUMNS_SQL, ascending

SINGLE_BATCH_EVENTS = (
    f"(SELECT {EVENT_COLUMNS_SQL}, DATE '2024-02-25' AS batch_date FROM web_events)"
)


def figures(events: str, historic: bool = False) -> str:
    """Build a subquery of per-batch imputation statistics."""
    return f"""(
        WITH pairs AS (
            SELECT batch_date, count(DISTINCT session_id) AS n FROM {events}
            WHERE user_id IS NOT NULL GROUP BY batch_date, user_id
        ), batches AS (
            SELECT batch_date, count(DISTINCT user_id) AS known_users,
                count(DISTINCT [session_id]) FILTER (user_id IS NULL) AS anonymous_sessions
            FROM {events} GROUP BY batch_date
        ), means AS (
            SELECT *, (
                SELECT avg(n) FROM pairs p
                WHERE p.batch_date {"<=" if historic else "="} b.batch_date
            ) AS avg_sessions_per_user
            FROM batches b
        )
        SELECT batch_date, known_users, avg_sessions_per_user,
            greatest(coalesce(round_even(avg_sessions_per_user, 0), 1), 1)::BIGINT AS group_size,
            anonymous_sessions, anonymous_sessions // group_size AS synthetic_ids,
            anonymous_sessions % group_size AS leftover_sessions
        FROM means
    )"""


def mapping(events: str, historic: bool = False) -> str:
    """Build a subquery of each anonymous session's candidate ``label`` and assigned ``fake_id``."""
    return f"""(
        SELECT *, (session_rank - 1) // group_size AS fake_index,
            concat('fake_id_', fake_index + 1, '_', batch_date + 1) AS label,
            if(fake_index < synthetic_ids, label, NULL) AS fake_id
        FROM (
            SELECT batch_date, session_id, count(*) AS anonymous_rows, row_number() OVER (
                PARTITION BY batch_date ORDER BY session_id NULLS FIRST) AS session_rank
            FROM {events} WHERE user_id IS NULL GROUP BY batch_date, session_id
        ) JOIN {figures(events, historic)} USING (batch_date)
    )"""


def imputed(events: str) -> str:
    """Build a subquery of events with imputed synthetic user IDs."""
    return f"""(
        SELECT e.* REPLACE (coalesce(e.user_id, fake_id) AS user_id),
            e.user_id IS NULL AND fake_id IS NOT NULL AS imputed
        FROM {events} e LEFT JOIN {mapping(events)} m USING (batch_date, session_id)
    )"""


SESSIONS_PER_USER = """
SELECT user_id, count(session_id) AS number_of_sessions
FROM (SELECT DISTINCT user_id, session_id FROM web_events) WHERE user_id IS NOT NULL GROUP BY 1
"""

AVG_SESSIONS_PER_USER = f"""
SELECT sum(number_of_sessions) / count(*) AS avg_sessions_per_user FROM ({SESSIONS_PER_USER})
"""

BATCH_GROUP_SIZES = f"SELECT * FROM {figures('web_events')}"

ANONYMOUS_SESSIONS = f"""
SELECT session_id, batch_date, anonymous_rows, session_rank FROM {mapping("web_events")}
"""

ANONYMOUS_SESSION_MAPPING = f"""
SELECT session_rank, session_id, fake_index, fake_id FROM {mapping(SINGLE_BATCH_EVENTS)}
"""

SYNTHETIC_ID_TABLE = f"""
SELECT batch_date, fake_index, fake_id, count(session_id) AS sessions,
    min(session_id) AS first_session_id, max(session_id) AS last_session_id
FROM {mapping("web_events")} WHERE fake_id IS NOT NULL GROUP BY ALL
"""

IMPUTE_ANONYMOUS_USERS = f"SELECT * FROM {imputed('web_events')}"

IMPUTE_ALL_ANONYMOUS_USERS = f"""
SELECT e.* REPLACE (coalesce(e.user_id, label) AS user_id),
    e.user_id IS NULL AND label IS NOT NULL AS imputed
FROM web_events e LEFT JOIN {mapping(SINGLE_BATCH_EVENTS)} USING (session_id)
"""

IMPUTE_WITH_HISTORIC_AVERAGE = f"""
SELECT batch_date, session_id, group_size, if(session_id IS NULL, NULL, fake_id) AS fake_id
FROM {mapping("web_events", historic=True)}
"""

SYNTHETIC_USER_COMPARISON = f"""
SELECT if(imputed, 'synthetic', 'known') AS kind, count(*) AS users, avg(s) AS mean_sessions,
    avg(e) AS mean_events, avg(c) AS mean_cities, avg((p > 0)::INT) AS buyer_share
FROM (
    SELECT imputed, count(DISTINCT session_id) AS s, count(DISTINCT id) AS e,
        count(DISTINCT city) AS c, count(*) FILTER (event_type = 'purchase') AS p
    FROM {imputed(SINGLE_BATCH_EVENTS)} WHERE user_id IS NOT NULL GROUP BY imputed, user_id
) GROUP BY 1
"""

MIXED_SESSIONS = """
SELECT session_id, count(*) - count(user_id) AS anonymous_rows, count(user_id) AS identified_rows,
    count(DISTINCT user_id) AS users
FROM web_events WHERE session_id IS NOT NULL
GROUP BY session_id HAVING anonymous_rows > 0 AND identified_rows > 0
"""

DROP_MIXED_SESSIONS = (
    f"SELECT * FROM web_events ANTI JOIN ({MIXED_SESSIONS}) USING (session_id)"
)

DROP_MIXED_IDENTIFIED_ROWS = f"""
SELECT * FROM web_events ANTI JOIN (
    SELECT id FROM web_events JOIN ({MIXED_SESSIONS}) USING (session_id) WHERE user_id IS NOT NULL
) USING (id)
"""

BACKFILL_SESSION_USER = f"""
SELECT e.* REPLACE (coalesce(e.user_id, first_user) AS user_id),
    e.user_id IS NULL AND first_user IS NOT NULL AS backfilled
FROM web_events e LEFT JOIN (
    SELECT session_id,
        first(user_id ORDER BY {ascending("sequence_number", "id", "user_id")}) AS first_user
    FROM web_events WHERE user_id IS NOT NULL GROUP BY session_id
) USING (session_id)
"""

_POLICY_OUTCOMES = {
    "keep": "SELECT * FROM web_events",
    "drop_session": DROP_MIXED_SESSIONS,
    "drop_identified": DROP_MIXED_IDENTIFIED_ROWS,
    "backfill": BACKFILL_SESSION_USER,
}

MIXED_POLICY_COMPARISON = " UNION ALL ".join(f"""
    SELECT '{policy}' AS policy, count(*) AS row_count,
        count(*) - count(user_id) AS anonymous_rows, count(DISTINCT user_id) AS known_users,
        count(DISTINCT [session_id]) FILTER (user_id IS NULL) AS anonymous_sessions,
        count(DISTINCT [user_id, session_id])
            FILTER (user_id IS NOT NULL AND session_id IS NOT NULL)
            / nullif(known_users, 0) AS avg_sessions_per_user
    FROM ({query})
    """ for policy, query in _POLICY_OUTCOMES.items())

LOCATION_MATCH_CANDIDATES = """
WITH places AS (
    SELECT state, city, postal_code, count(DISTINCT session_id) AS anonymous_sessions
    FROM web_events
    WHERE user_id IS NULL AND state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, count(u.id) FILTER (u.postal_code = p.postal_code) AS place_users,
    count(u.id) AS city_users,
    if(place_users = 1, max(u.id) FILTER (u.postal_code = p.postal_code), NULL) AS only_user_id
FROM places p LEFT JOIN store_users u ON u.state = p.state AND u.city = p.city
GROUP BY p.state, p.city, p.postal_code, p.anonymous_sessions
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT session_id, user_id, ip_address FROM web_events WHERE session_id IS NOT NULL
), ties AS (
    SELECT session_id, 'user ' || user_id AS tie FROM seen
    UNION
    SELECT session_id, 'address ' || ip_address FROM seen
    QUALIFY count(DISTINCT user_id) OVER (PARTITION BY ip_address) <= 5
), labels(session_id, cluster_id) USING KEY (session_id) AS (
    SELECT DISTINCT session_id, session_id FROM seen
    UNION ALL
    SELECT t.session_id, min(offered)
    FROM (
        SELECT tie, min(cluster_id) AS offered FROM labels JOIN ties USING (session_id) GROUP BY 1
    ) JOIN ties t USING (tie) JOIN recurring.labels held ON held.session_id = t.session_id
    WHERE offered < held.cluster_id GROUP BY 1
), clusters AS (
    SELECT cluster_id, count(DISTINCT session_id) AS cluster_sessions,
        count(DISTINCT user_id) AS cluster_users,
        if(cluster_users = 1, min(user_id), NULL) AS resolved_user_id
    FROM labels JOIN seen USING (session_id) GROUP BY cluster_id
)
SELECT * FROM labels JOIN clusters USING (cluster_id)
"""
