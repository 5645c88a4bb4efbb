"""Reference DuckDB SQL for the data quality queries."""

from clickmill.plans.sql_parts import (
    EVENT_COLUMNS_SQL,
    VALID_SOURCE_PREDICATE,
    VALID_TYPE_PREDICATE,
    ascending,
    null_counts_sql,
)
from clickmill.schemas import EVENT_COLUMNS

_TABLES = (
    "web_events",
    "store_users",
    "store_orders",
    "store_products",
    "store_order_items",
)

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in _TABLES
)

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM {null_counts_sql(table)}"
    for table in _TABLES
)

PREVIEW_LATEST_EVENTS = f"""
SELECT (row_number() OVER (
    ORDER BY created_at DESC NULLS LAST, {ascending(*EVENT_COLUMNS, "batch_date")}
))::INT AS position, *
FROM web_events QUALIFY position <= 20
"""

HEAVY_HITTERS = """
SELECT column_name, value, count(*) AS approx_rows, any_value(n) AS total_rows
FROM (
    UNPIVOT (SELECT session_id, user_id, ip_address, uri, count(*) OVER () AS n FROM web_events)
    ON session_id, user_id, ip_address, uri INTO NAME column_name VALUE value
) GROUP BY 1, 2 HAVING approx_rows * 200 >= total_rows
"""

EVENT_DOMAIN_VIOLATIONS = f"""
SELECT column_name, value, count(*) AS row_count, min(batch_date) AS first_batch_date,
    max(batch_date) AS last_batch_date
FROM (
    SELECT 'traffic_source' AS column_name, traffic_source AS value, batch_date
    FROM web_events WHERE NOT {VALID_SOURCE_PREDICATE}
    UNION ALL
    SELECT 'event_type', event_type, batch_date FROM web_events WHERE NOT {VALID_TYPE_PREDICATE}
) GROUP BY 1, 2
"""

NULL_RATE_DRIFT = f"""
WITH profile AS {null_counts_sql("web_events", "batch_date")}
SELECT *, coalesce(null_rate > 0.05 AND null_rate > 2 * baseline_rate, false) AS drifted
FROM (
    SELECT batch_date, column_name, null_count, null_count / row_count AS null_rate, (
        SELECT sum(b.null_count) / sum(b.row_count) FROM profile b
        WHERE b.column_name = p.column_name AND p.batch_date - b.batch_date BETWEEN 1 AND 7
    ) AS baseline_rate
    FROM profile p
)
"""

DUPLICATE_EVENT_IDS = f"""
SELECT id, count(*) AS copies, count(DISTINCT ({EVENT_COLUMNS_SQL})) AS variants,
    count(DISTINCT [user_id]) AS user_variants, count(DISTINCT batch_date) AS batches,
    count(DISTINCT (batch_date, user_id)) AS survivors
FROM web_events WHERE id IS NOT NULL GROUP BY id HAVING copies > 1
"""

SESSION_SEQUENCE_AUDIT = """
SELECT session_id, count(*) AS numbers, max(sequence_number) - count(*) AS missing_numbers,
    count(*) FILTER (ids > 1) AS reused_numbers, count(*) FILTER (seen < earlier) AS time_reversals
FROM (
    SELECT session_id, sequence_number, count(DISTINCT id) AS ids, min(created_at) AS seen,
        lag(seen) OVER (PARTITION BY session_id ORDER BY sequence_number) AS earlier
    FROM web_events WHERE session_id IS NOT NULL AND sequence_number >= 1 GROUP BY 1, 2
) GROUP BY session_id HAVING missing_numbers + reused_numbers + time_reversals > 0
"""

LATE_EVENT_REPORT = """
SELECT DISTINCT event_date, lag_days, count(*) OVER (PARTITION BY event_date, lag_days) AS events,
    cume_dist() OVER (PARTITION BY event_date ORDER BY lag_days) AS arrived_share
FROM (
    SELECT min(created_at)::DATE AS event_date, (min(batch_date) - event_date)::INT AS lag_days
    FROM web_events WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id
)
"""

PRODUCTS_MISSING_BRAND = "SELECT * FROM store_products WHERE brand IS NULL"

FILL_PRODUCT_NULLS = """
SELECT id, cost, coalesce(category, 'Suli') AS category, coalesce(name, 'Suli') AS name,
    coalesce(brand, 'Suli') AS brand, retail_price, coalesce(department, 'Suli') AS department,
    coalesce(sku, 'Suli') AS sku, distribution_center_id
FROM store_products
"""

AUDIT_DIMENSION_TABLES = f"""
WITH raw AS (
    SELECT 'users' AS table_name, * FROM {null_counts_sql("store_users")}
    UNION ALL SELECT 'orders', * FROM {null_counts_sql("store_orders")}
    UNION ALL SELECT 'products', * FROM {null_counts_sql("store_products")}
)
SELECT table_name, 'raw' AS stage, 'null_count' AS metric, column_name, null_count AS value FROM raw
UNION SELECT table_name, 'raw', 'row_count', NULL, row_count FROM raw
UNION SELECT 'orders', 'raw', 'delivered_not_shipped', NULL, count(delivered_at)
    FROM store_orders WHERE shipped_at IS NULL
UNION SELECT 'orders', 'raw', 'returned_not_delivered', NULL, count(returned_at)
    FROM store_orders WHERE delivered_at IS NULL
UNION SELECT 'products', 'filled', 'null_count', column_name, null_count
    FROM {null_counts_sql(f"({FILL_PRODUCT_NULLS})")}
"""

_LIFECYCLE_RULES = {
    "delivered_not_shipped": "delivered_at IS NOT NULL AND shipped_at IS NULL",
    "returned_not_delivered": "returned_at IS NOT NULL AND delivered_at IS NULL",
    "shipped_before_created": "shipped_at < created_at",
    "delivered_before_shipped": "delivered_at < shipped_at",
    "returned_before_delivered": "returned_at < delivered_at",
}

ORDER_LIFECYCLE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT order_id, '{rule}' AS rule, status FROM store_orders WHERE {predicate}"
    for rule, predicate in _LIFECYCLE_RULES.items()
)

ORDER_LIFECYCLE_FUNNEL = """
SELECT *, reached / nullif(lag(reached) OVER (ORDER BY position), 0) AS rate
FROM (
    SELECT 'created' AS stage, 1 AS position, count(created_at) AS reached FROM store_orders
    UNION ALL SELECT 'shipped', 2, count(shipped_at) FROM store_orders
    UNION ALL SELECT 'delivered', 3, count(delivered_at) FROM store_orders
    UNION ALL SELECT 'returned', 4, count(returned_at) FROM store_orders
)
"""

ORDER_DOMAIN_VIOLATIONS = """
SELECT column_name, value, count(*) AS row_count FROM (
    SELECT 'status' AS column_name, status AS value,
        status IN ('Placed', 'Shipped', 'Delivered', 'Returned', 'Cancelled') AS sound
    FROM store_orders
    UNION ALL SELECT 'gender', gender, gender IN ('F', 'M') FROM store_orders
    UNION ALL SELECT 'num_of_item', num_of_item::VARCHAR, num_of_item BETWEEN 1 AND 1000
    FROM store_orders
) WHERE sound IS NOT TRUE GROUP BY 1, 2
"""

ORDER_ITEM_RECONCILIATION = """
SELECT order_id, CASE
        WHEN NOT has_order THEN 'no_order' WHEN found_items = 0 THEN 'no_items'
        WHEN declared_items IS DISTINCT FROM found_items THEN 'count_differs'
        WHEN other_user_items > 0 THEN 'user_differs' END AS problem,
    declared_items, found_items, other_user_items
FROM (
    SELECT coalesce(o.order_id, i.order_id) AS order_id, count(o.order_id) > 0 AS has_order,
        max(num_of_item) AS declared_items, count(i.id) AS found_items,
        count(*) FILTER (i.user_id <> o.user_id) AS other_user_items
    FROM store_orders o FULL JOIN store_order_items i ON i.order_id = o.order_id GROUP BY 1
) WHERE order_id IS NOT NULL AND problem IS NOT NULL
"""

_FOREIGN_KEYS = (
    ("events_user", "web_events", "user_id", "SELECT id::VARCHAR FROM store_users"),
    ("orders_user", "store_orders", "user_id", "SELECT id FROM store_users"),
    ("items_user", "store_order_items", "user_id", "SELECT id FROM store_users"),
    (
        "items_order",
        "store_order_items",
        "order_id",
        "SELECT order_id FROM store_orders",
    ),
    (
        "items_product",
        "store_order_items",
        "product_id",
        "SELECT id FROM store_products",
    ),
)

ORPHAN_REFERENCES = " UNION ALL ".join(f"""
    SELECT '{name}' AS relation, count(*) AS child_rows, count(*) - count(link) AS null_rows,
        count(link) FILTER (orphan) AS orphan_rows,
        count(DISTINCT link) FILTER (orphan) AS orphan_keys
    FROM (SELECT {foreign_key} AS link, {foreign_key} NOT IN ({parent_keys_sql}) AS orphan FROM {table})
    """ for name, table, foreign_key, parent_keys_sql in _FOREIGN_KEYS)

USER_RECORD_AUDIT = r"""
WITH users AS (
    SELECT *, nullif(lower(trim(email, ' ')), '') AS address,
        coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS located,
        regexp_extract(user_geom, '^POINT\((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['x', 'y']) AS p
    FROM store_users
)
SELECT id, 'age' AS problem FROM users WHERE (age BETWEEN 1 AND 120) IS NOT TRUE
UNION ALL SELECT id, 'gender' FROM users WHERE (gender IN ('F', 'M')) IS NOT TRUE
UNION ALL SELECT id, 'coordinates' FROM users WHERE NOT located
UNION ALL SELECT id, 'geom' FROM users WHERE located AND (
    abs(try_cast(p.x AS DOUBLE) - longitude) <= 0.001
    AND abs(try_cast(p.y AS DOUBLE) - latitude) <= 0.001) IS NOT TRUE
UNION ALL SELECT id, 'shared_email' FROM users
    QUALIFY count(address) OVER (PARTITION BY address) > 1
"""
