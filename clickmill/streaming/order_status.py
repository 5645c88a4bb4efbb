"""Order lifecycle funnel counts by order date, updated incrementally from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.conditions import all_not_null
from clickmill.functions.times import utc_date
from clickmill.functions.values import is_cancelled
from clickmill.operators.frames import union_all
from clickmill.parallel import run_in_parallel
from clickmill.plans.warehouse.orders import (
    latest_states,
    initialize_orders,
    get_orders_table,
)
from clickmill.schemas import ORDER_STAGES
from clickmill.sources.keyed_table import KeyedTable
from clickmill.streaming.runner import RUN_ONCE, RunOptions, start
from clickmill.workspace import materialize, scratch_scope

_QUERY_NAME = "order_status"


def get_order_status_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of daily total, shipped, delivered, returned and cancelled order counts."""
    return KeyedTable(
        spark, f"{root}/{_QUERY_NAME}/counts", ["order_date"], ranged=False
    )


def start_order_status(
    starting_orders: DataFrame,
    changes: DataFrame,
    root: str,
    run: RunOptions = RUN_ONCE,
) -> StreamingQuery:
    """Update the stored counts from a stream that may contain duplicate or out-of-order changes.

    A change can move an order to another date or revert a stage, and streaming aggregations do not
    support retractions. Instead, each micro-batch looks up the affected orders, subtracts their old
    contributions and adds the new ones. It reads only earlier versions, so replays are idempotent.
    """
    spark = changes.sparkSession
    orders_table = get_orders_table(spark, f"{root}/{_QUERY_NAME}")
    counts_table = get_order_status_table(spark, root)
    initialize_orders(orders_table, starting_orders)
    if counts_table.version() is None:
        counts_table.replace(
            _sum_daily_counts(_compute_count_deltas(orders_table.read(), +1))
        )

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with scratch_scope(spark):
            previous_df = materialize(orders_table.matching(batch_df, before=version))
            updated_df = latest_states(previous_df.unionByName(batch_df))
            totals_df = _sum_daily_counts(
                counts_table.read(before=version),
                _compute_count_deltas(previous_df, -1),
                _compute_count_deltas(updated_df, +1),
            )
            run_in_parallel(
                spark,
                lambda: orders_table.upsert(updated_df, version),
                lambda: counts_table.replace(totals_df, version),
            )

    return start(
        spark, changes.writeStream.foreachBatch(apply_changes), root, _QUERY_NAME, run
    )


def _compute_count_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    count_conditions = {
        "orders": lit(True),
        **{stage: all_not_null(f"{stage}_at") for stage in ORDER_STAGES[1:]},
        "cancelled": is_cancelled(),
    }
    return orders_df.select(
        utc_date("created_at").alias("order_date"),
        *(
            (condition.cast("long") * sign).alias(name)
            for name, condition in count_conditions.items()
        ),
    )


def _sum_daily_counts(*count_dfs: DataFrame) -> DataFrame:
    combined_df = union_all(count_dfs)
    sum_exprs = [
        F.sum(name).alias(name) for name in combined_df.drop("order_date").columns
    ]
    return combined_df.groupBy("order_date").agg(*sum_exprs).filter(col("orders") > 0)
