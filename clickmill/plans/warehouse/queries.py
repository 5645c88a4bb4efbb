"""Warehouse load jobs over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod

from clickmill.plans.warehouse import build, history, order_history, orders
from clickmill.sources.tables import read_table, save_table
from clickmill.workspace import new_scratch_path


def merge_event_history(
    spark: SparkSession,
    data_dir: str,
    merge_from: date = date(2024, 2, 19),
    output_root: str | None = None,
) -> DataFrame:
    """Load the batches before ``merge_from`` as the event history, then merge in the rest."""
    table = history.get_event_history_table(
        spark, output_root or new_scratch_path(spark, "warehouse")
    )
    events = read_table(spark, data_dir, "web_events")
    history.merge_deliveries(table, events.filter(col("batch_date") < merge_from))
    history.merge_deliveries(table, events.filter(col("batch_date") >= merge_from))
    return table.read()


def merge_order_updates(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the orders snapshot, upsert the changes and return the latest state of each order."""
    table = orders.get_orders_table(
        spark, output_root or new_scratch_path(spark, "warehouse")
    )
    orders.initialize_orders(table, read_table(spark, data_dir, "store_orders"))
    orders.upsert_order_changes(table, read_table(spark, data_dir, "order_updates"))
    return table.read()


def order_state_history(
    spark: SparkSession,
    data_dir: str,
    num_loads: int = 2,
    output_root: str | None = None,
) -> DataFrame:
    """Build the SCD Type 2 order history, merging changes in ``num_loads`` incremental loads."""
    table = order_history.get_order_history_table(
        spark, output_root or new_scratch_path(spark, "warehouse")
    )
    order_history.initialize_history(table, read_table(spark, data_dir, "store_orders"))
    changes = read_table(spark, data_dir, "order_updates")
    for load_index in range(num_loads):
        order_history.merge_into_history(
            table, changes.filter(pmod("change_id", num_loads) == load_index)
        )
    return order_history.read_order_versions(table)


def warehouse_marts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the staging models and marts, and report their row counts and primary key checks."""
    root = output_root or new_scratch_path(spark, "warehouse")
    report = build.check_keys(build.build_warehouse(spark, data_dir, root))
    return save_table(report, f"{root}/build_report.parquet")
