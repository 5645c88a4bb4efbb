"""DuckDB reference queries for the sales and fulfilment reports."""

from clickmill.plans.sql_parts import VALID_SOURCE_PREDICATE, days


def _sum_excluding_returns_sql(amount_col: str) -> str:
    return f"coalesce(sum({amount_col}::DOUBLE) FILTER (returned_at IS NULL AND isfinite({amount_col})), 0)"


PRODUCT_PERFORMANCE = f"""
SELECT p.id AS product_id, coalesce(p.brand, 'Suli') AS brand, viewed.*, sold.*
FROM store_products p, LATERAL (
    SELECT count(DISTINCT e.id) AS views, count(DISTINCT session_id) AS viewing_sessions
    FROM web_events e WHERE event_type = 'product' AND split_part(uri, '?', 1) = '/product/' || p.id
) viewed, LATERAL (
    SELECT count(*) AS items_sold, count(returned_at) AS items_returned,
        {_sum_excluding_returns_sql("sale_price")} AS revenue
    FROM store_order_items i WHERE i.product_id = p.id AND status IS DISTINCT FROM 'Cancelled'
) sold
"""

MONTHLY_CATEGORY_SALES = f"""
SELECT date_trunc('month', i.created_at)::DATE AS month, country, category, count(*) AS items,
    count(DISTINCT user_id) AS buyers, count(returned_at) AS items_returned,
    {_sum_excluding_returns_sql("sale_price")} AS revenue, {_sum_excluding_returns_sql("p.cost")} AS cost
FROM store_order_items i LEFT JOIN store_products p ON p.id = i.product_id
LEFT JOIN store_users u ON u.id = i.user_id
WHERE i.created_at IS NOT NULL AND status IS DISTINCT FROM 'Cancelled' GROUP BY 1, 2, 3
"""

ORDER_ATTRIBUTION = f"""
SELECT DISTINCT ON (order_id) order_id, session_id, traffic_source, e.created_at AS touched_at
FROM store_orders o
LEFT JOIN (SELECT * FROM web_events WHERE session_id IS NOT NULL AND {VALID_SOURCE_PREDICATE}) e
    ON e.user_id = o.user_id::VARCHAR
    AND e.created_at BETWEEN o.created_at - INTERVAL 168 HOUR AND o.created_at
ORDER BY touched_at DESC, session_id, traffic_source
"""

ORDER_BACKLOG_BY_DAY = f"""
SELECT day, count(order_id) FILTER (NOT shipped AND NOT delivered) AS awaiting_shipment,
    count(order_id) FILTER (shipped AND NOT delivered) AS in_transit
FROM (
    SELECT day, order_id, (shipped_at::DATE <= day) IS TRUE AS shipped,
        (delivered_at::DATE <= day) IS TRUE AS delivered
    FROM {days("2023-01-01", "2024-02-25")}
    LEFT JOIN (SELECT * FROM store_orders WHERE status IS DISTINCT FROM 'Cancelled')
        ON created_at::DATE <= day
) GROUP BY day
"""

FULFILMENT_TIMES = """
SELECT distribution_center_id, leg, count(*) AS items, avg(taken) AS mean_hours,
    quantile_cont(taken, 0.5) AS median_hours, quantile_cont(taken, 0.95) AS p95_hours
FROM (
    SELECT product_id, unnest(['ship', 'deliver', 'return']) AS leg,
        (epoch_us(unnest([shipped_at, delivered_at, returned_at]))
            - epoch_us(unnest([created_at, shipped_at, delivered_at]))) / 3600e6 AS taken
    FROM store_order_items
) LEFT JOIN store_products ON id = product_id
WHERE taken >= 0 GROUP BY 1, 2
"""

ABANDONED_CARTS = """
WITH steps AS (
    FROM web_events
    WHERE session_id IS NOT NULL AND sequence_number IS NOT NULL AND created_at IS NOT NULL
), carts AS (
    SELECT DISTINCT ON (session_id) session_id, sequence_number AS cart, created_at AS carted_at
    FROM steps WHERE event_type = 'cart' ORDER BY cart DESC, carted_at DESC
), users AS (
    SELECT DISTINCT ON (session_id) session_id, user_id FROM steps WHERE user_id IS NOT NULL
    ORDER BY sequence_number DESC, user_id
), viewed AS (
    SELECT DISTINCT ON (session_id) session_id, p.id AS product_id, retail_price
    FROM steps JOIN carts USING (session_id)
    JOIN store_products p ON split_part(uri, '?', 1) = '/product/' || p.id
    WHERE event_type = 'product' AND sequence_number < cart ORDER BY sequence_number DESC, p.id
)
SELECT session_id, user_id, carted_at, product_id, retail_price, EXISTS (
    FROM store_order_items i
    WHERE i.product_id = viewed.product_id AND i.user_id::VARCHAR = users.user_id
        AND i.created_at BETWEEN carted_at AND carted_at + INTERVAL 168 HOUR
) AS recovered
FROM carts LEFT JOIN users USING (session_id) LEFT JOIN viewed USING (session_id)
WHERE NOT EXISTS (
    FROM steps s
    WHERE s.session_id = carts.session_id AND event_type = 'purchase' AND sequence_number > cart
)
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM (
        SELECT DISTINCT order_id, product_id FROM store_order_items
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL
            AND status IS DISTINCT FROM 'Cancelled'
    )
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_orders,
    count(*) / a.orders AS confidence,
    count(*) / a.orders / (b.orders / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 2
"""
