"""Marts: the fact and dimension tables that analysts query.

Where a join key may be skewed, the many side is pre-aggregated by that key before the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from clickmill.functions.conditions import null_as_false, all_not_null
from clickmill.functions.times import seconds_between, utc_date
from clickmill.functions.values import is_event, strip_query_string, total
from clickmill.operators.skew import lookup_join
from clickmill.plans.behaviour.sessions import summarise_sessions
from clickmill.plans.commerce.attribution import attribute_last_touch
from clickmill.plans.commerce.sales import PRODUCT_PAGE_PREFIX

SALES_MEASURES = ["items_sold", "items_returned", "revenue", "margin"]

# Fallback channel for orders with no attributable session in the seven-day lookback window.
UNATTRIBUTED = "Unattributed"


def fct_sessions(stg_events: DataFrame) -> DataFrame:
    """Build one row per session. ``user_id`` is the first non-imputed user id, or null if none."""
    non_imputed_user_id = when(~col("imputed"), col("user_id"))
    events = stg_events.withColumn("user_id", non_imputed_user_id)
    return summarise_sessions(events, unique_ids=True).withColumns(
        {
            "session_date": utc_date("started_at"),
            "duration_seconds": seconds_between("started_at", "ended_at"),
        }
    )


def fct_sales(stg_order_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Build one row per item sold.

    Revenue and margin are null for returned items. Margin is also null if price or cost is missing.
    """
    product_lookup = stg_products.select("product_id", "category", "department", "cost")
    revenue = when(~col("returned"), col("sale_price"))
    return lookup_join(
        stg_order_items.filter("sold"), product_lookup, ["product_id"]
    ).select(
        "item_id",
        "order_id",
        "user_id",
        "product_id",
        "category",
        "department",
        utc_date("created_at").alias("sale_date"),
        "returned",
        revenue.alias("revenue"),
        (revenue - col("cost")).alias("margin"),
    )


def fct_orders(
    stg_orders: DataFrame, fct_sales: DataFrame, stg_events: DataFrame
) -> DataFrame:
    """Build one row per order, with sales measures and last-touch attribution."""
    # Imputed user ids have no account, so they cannot match an order.
    identified_events = stg_events.filter(~col("imputed"))
    return (
        stg_orders.join(_aggregate_sales_by(fct_sales, "order_id"), "order_id", "left")
        .join(attribute_last_touch(stg_orders, identified_events), "order_id", "left")
        .fillna(0, SALES_MEASURES)
    )


def dim_customers(
    stg_users: DataFrame, fct_orders: DataFrame, fct_sessions: DataFrame
) -> DataFrame:
    """Build one row per user, with order and session metrics."""
    order_metrics = (
        fct_orders.filter(~col("cancelled"))
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            *_sum_columns(*SALES_MEASURES),
        )
    )
    session_metrics = fct_sessions.groupBy(col("user_id").alias("visitor")).agg(
        count("*").alias("sessions"), F.max("session_date").alias("last_visit_date")
    )
    return (
        stg_users.join(order_metrics, "user_id", "left")
        .join(session_metrics, col("user_id").cast("string") == col("visitor"), "left")
        .drop("visitor")
        .fillna(0, ["orders", "sessions", *SALES_MEASURES])
    )


def dim_products(
    stg_products: DataFrame, fct_sales: DataFrame, stg_events: DataFrame
) -> DataFrame:
    """Build one row per product, with page views, sales measures and return rate."""
    page_views = (
        stg_events.filter(is_event("product"))
        .groupBy(strip_query_string("uri").alias("page"))
        .agg(count("*").alias("views"))
    )
    product_page = concat(lit(PRODUCT_PAGE_PREFIX), col("product_id").cast("string"))
    return (
        stg_products.join(
            _aggregate_sales_by(fct_sales, "product_id"), "product_id", "left"
        )
        .join(page_views, col("page") == product_page, "left")
        .drop("page")
        .fillna(0, ["views", *SALES_MEASURES])
        .withColumn("return_rate", try_divide("items_returned", "items_sold"))
    )


def daily_channels(fct_sessions: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Aggregate sessions and attributed orders by day and traffic source."""
    sessions = fct_sessions.select(
        col("session_date").alias("day"),
        "traffic_source",
        lit(1).alias("sessions"),
        all_not_null("user_id").cast("int").alias("identified_sessions"),
        null_as_false(col("purchases") > 0).cast("int").alias("purchasing_sessions"),
    )
    orders = fct_orders.filter(~col("cancelled")).select(
        col("order_date").alias("day"),
        coalesce("traffic_source", lit(UNATTRIBUTED)).alias("traffic_source"),
        lit(1).alias("orders"),
        *SALES_MEASURES,
    )
    activity = sessions.unionByName(orders, allowMissingColumns=True).filter(
        all_not_null("day")
    )
    group_keys = ["day", "traffic_source"]
    return activity.groupBy(*group_keys).agg(
        *_sum_columns(*activity.drop(*group_keys).columns)
    )


def _aggregate_sales_by(fct_sales: DataFrame, key: str) -> DataFrame:
    return fct_sales.groupBy(key).agg(
        count("*").alias("items_sold"),
        count_if("returned").alias("items_returned"),
        *_sum_columns("revenue", "margin"),
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [total(name).alias(name) for name in columns]
