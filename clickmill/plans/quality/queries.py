"""Data quality queries over the tables in a data directory."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, desc_nulls_last

from clickmill.operators import profiling
from clickmill.operators.frames import union_labelled
from clickmill.operators.ordering import top_n_rows
from clickmill.operators.sketches import find_heavy_hitters
from clickmill.operators.validation import count_domain_violations
from clickmill.plans.quality import dimensions, events, orders, users
from clickmill.sources.metrics import save_with_metrics
from clickmill.sources.tables import read_table, read_tables, save_table, write_table
from clickmill.workspace import new_scratch_path

PROFILED_TABLES = (
    "web_events",
    "store_users",
    "store_orders",
    "store_products",
    "store_order_items",
)

# Relation name -> (child table, foreign key, parent table, parent key).
FOREIGN_KEYS = {
    "events_user": ("web_events", "user_id", "store_users", "id"),
    "orders_user": ("store_orders", "user_id", "store_users", "id"),
    "items_user": ("store_order_items", "user_id", "store_users", "id"),
    "items_order": ("store_order_items", "order_id", "store_orders", "order_id"),
    "items_product": ("store_order_items", "product_id", "store_products", "id"),
}


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table."""
    return _profile_tables(
        spark, data_dir, lambda df: df.agg(count("*").alias("row_count"))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null count for every column of every table."""
    return _profile_tables(spark, data_dir, profiling.null_profile)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and approximate distinct count for every column of every table."""
    return _profile_tables(spark, data_dir, profiling.approx_profile)


def preview_latest_events(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most recent events to spot-check a load."""
    df = read_table(spark, data_dir, "web_events")
    return top_n_rows(
        df, n, [desc_nulls_last("created_at"), *df.drop("created_at").columns]
    )


def heavy_hitters(spark: SparkSession, data_dir: str, one_in: int = 200) -> DataFrame:
    """Find sessions, users, IP addresses and URIs with at least ``1 / one_in`` of all events."""
    columns = ["session_id", "user_id", "ip_address", "uri"]
    frequent_values = find_heavy_hitters(
        read_table(spark, data_dir, "web_events"), columns, one_in
    )
    return frequent_values.withColumnRenamed("row_count", "approx_rows")


def event_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic sources and event types that the allow-lists would silently drop."""
    return events.find_disallowed_values(read_table(spark, data_dir, "web_events"))


def null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates per batch and flag those well above the trailing seven-day baseline."""
    return events.detect_null_rate_drift(read_table(spark, data_dir, "web_events"))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event ids and whether their rows conflict."""
    return events.find_duplicate_ids(read_table(spark, data_dir, "web_events"))


def session_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with sequence gaps, reused sequence numbers or out-of-order timestamps."""
    return events.find_sequence_violations(read_table(spark, data_dir, "web_events"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lags per event date, to show when a day's data is complete."""
    return events.compute_arrival_lags(read_table(spark, data_dir, "web_events"))


def audit_dimension_tables(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Audit users, orders and products; write the report and the products with a missing brand."""
    root = output_root or new_scratch_path(spark, "dimension-audit")
    users_df, orders_df, products_df = read_tables(
        spark, data_dir, "store_users", "store_orders", "store_products"
    )
    write_table(
        dimensions.filter_missing_brand(products_df), f"{root}/products_missing_brand"
    )
    return save_table(
        dimensions.audit_report(users_df, orders_df, products_df),
        f"{root}/audit_report",
    )


def products_missing_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with a missing brand, for correction at the source."""
    return dimensions.filter_missing_brand(
        read_table(spark, data_dir, "store_products")
    )


def fill_product_nulls(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Fill nulls in product string columns and write the result with before/after null counts."""
    products_df = read_table(spark, data_dir, "store_products")
    output_dir = (
        f"{output_root or new_scratch_path(spark, 'catalogue')}/filled_products"
    )
    return save_with_metrics(products_df, dimensions.fill_missing_text, output_dir)


def order_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with skipped stages or out-of-order stage timestamps."""
    return orders.find_lifecycle_violations(read_table(spark, data_dir, "store_orders"))


def order_lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that reach each lifecycle stage, with stage-to-stage conversion rates."""
    return orders.compute_lifecycle_funnel(read_table(spark, data_dir, "store_orders"))


def order_domain_violations(
    spark: SparkSession, data_dir: str, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count order values that violate the per-column ``rules``, or the defaults if none are given."""
    orders_df = read_table(spark, data_dir, "store_orders")
    return count_domain_violations(orders_df, rules or orders.build_order_value_rules())


def order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with their items, returning missing records and count or buyer mismatches."""
    tables = read_tables(spark, data_dir, "store_orders", "store_order_items")
    return orders.reconcile_items(*tables)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, orders and items that reference a nonexistent user, order or product."""
    tables = _read_profiled_tables(spark, data_dir)
    counts = {
        relation: dimensions.count_orphans(
            tables[child], foreign_key, tables[parent], parent_key
        )
        for relation, (child, foreign_key, parent, parent_key) in FOREIGN_KEYS.items()
    }
    return union_labelled("relation", counts)


def user_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with invalid values, inconsistent coordinates or a duplicate email."""
    return users.find_user_violations(read_table(spark, data_dir, "store_users"))


def _read_profiled_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip(PROFILED_TABLES, read_tables(spark, data_dir, *PROFILED_TABLES)))


def _profile_tables(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = _read_profiled_tables(spark, data_dir)
    return union_labelled(
        "table_name", {name: profile_fn(df) for name, df in tables.items()}
    )
