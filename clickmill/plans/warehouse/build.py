"""Build the warehouse: store the staging models, then the marts on them, and test their keys."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickmill.functions.conditions import all_not_null
from clickmill.functions.values import total
from clickmill.operators.frames import union_labelled
from clickmill.parallel import run_in_parallel
from clickmill.plans.cleaning.clean import clean_batches
from clickmill.plans.warehouse import marts, staging
from clickmill.sources.tables import read_table, save_table
from clickmill.workspace import materialize, scratch_scope

# The columns that identify a row of each model.
MODEL_KEYS = {
    "stg_events": ["id"],
    "stg_event_balance": ["batch_date"],
    "stg_users": ["user_id"],
    "stg_products": ["product_id"],
    "stg_orders": ["order_id"],
    "stg_order_items": ["item_id"],
    "fct_sessions": ["session_id"],
    "fct_sales": ["item_id"],
    "fct_orders": ["order_id"],
    "dim_customers": ["user_id"],
    "dim_products": ["product_id"],
    "daily_channels": ["day", "traffic_source"],
}


def build_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> dict[str, DataFrame]:
    """Rebuild every model as ``<warehouse_dir>/<model>.parquet``, and return the stored tables."""
    models: dict[str, DataFrame] = {}

    def store(model: Callable[..., DataFrame], *inputs: DataFrame) -> DataFrame:
        name = model.__name__
        with scratch_scope(spark):
            models[name] = save_table(model(*inputs), f"{warehouse_dir}/{name}.parquet")
        return models[name]

    def stage(model: Callable[[DataFrame], DataFrame], source: str) -> DataFrame:
        return store(model, read_table(spark, data_dir, source))

    def stage_events() -> DataFrame:
        with scratch_scope(spark):
            cleaned = materialize(
                clean_batches(read_table(spark, data_dir, "web_events")).events
            )
            staged = store(staging.stg_events, cleaned)
            store(staging.stg_event_balance, cleaned, staged)
        return staged

    events, users, products, orders, items = run_in_parallel(
        spark,
        stage_events,
        partial(stage, staging.stg_users, "store_users"),
        partial(stage, staging.stg_products, "store_products"),
        partial(stage, staging.stg_orders, "store_orders"),
        partial(stage, staging.stg_order_items, "store_order_items"),
    )
    sessions, sales = run_in_parallel(
        spark,
        partial(store, marts.fct_sessions, events),
        partial(store, marts.fct_sales, items, products),
    )
    order_facts, _ = run_in_parallel(
        spark,
        partial(store, marts.fct_orders, orders, sales, events),
        partial(store, marts.dim_products, products, sales, events),
    )
    run_in_parallel(
        spark,
        partial(store, marts.dim_customers, users, order_facts, sessions),
        partial(store, marts.daily_channels, sessions, order_facts),
    )
    return models


def check_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Each model's row count, and its rows with a null or repeated key, which should be none."""

    def check(name: str) -> DataFrame:
        key = MODEL_KEYS[name]
        rows = col("count")
        return (
            models[name]
            .groupBy(*key)
            .count()
            .agg(
                lit("staging" if name.startswith("stg_") else "marts").alias("layer"),
                lit(", ".join(key)).alias("key"),
                total(rows).alias("row_count"),
                total(when(~all_not_null(*key), rows)).alias("null_keys"),
                total(rows - 1).alias("repeated_keys"),
            )
        )

    return union_labelled("model", {name: check(name) for name in sorted(models)})
