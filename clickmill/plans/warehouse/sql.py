"""Reference DuckDB SQL for the warehouse load jobs."""

from clickmill.plans.sql_parts import EVENT_COLUMNS_SQL, ascending
from clickmill.schemas import EVENT_COLUMNS, ORDER

MERGE_EVENT_HISTORY = f"""
SELECT DISTINCT ON (id, user_id) {EVENT_COLUMNS_SQL},
    min(batch_date) OVER (PARTITION BY id, user_id) AS first_batch_date,
    batch_date AS last_batch_date
FROM web_events WHERE id IS NOT NULL ORDER BY batch_date DESC, {ascending(*EVENT_COLUMNS)}
"""

MERGE_ORDER_UPDATES = """
SELECT * FROM store_orders ANTI JOIN order_updates USING (order_id)
UNION ALL BY NAME
(SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY changed_at DESC, change_id DESC)
"""

_STATE_COLUMNS_SQL = ", ".join(ORDER.names[1:])

ORDER_STATE_HISTORY = f"""
WITH states AS (
    FROM store_orders UNION ALL BY NAME
    (SELECT DISTINCT ON (order_id, changed_at) * FROM order_updates ORDER BY change_id DESC)
), opening AS (
    FROM (SELECT *, struct_pack({_STATE_COLUMNS_SQL}) AS state FROM states) QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
)
SELECT order_id, (row_number() OVER by_time)::INT AS version, {_STATE_COLUMNS_SQL},
    changed_at AS valid_from, lead(changed_at) OVER by_time AS valid_to
FROM opening WINDOW by_time AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
"""
