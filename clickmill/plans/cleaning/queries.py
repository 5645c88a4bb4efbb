"""Cleaning jobs that read from a directory of tables.

Jobs that write take an ``output_root``, which defaults to a new directory in the cluster's shared
storage. They return the rows read back from their output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from clickmill.functions.conditions import has_allowed_values
from clickmill.operators import dedupe
from clickmill.plans.cleaning.accounting import (
    compute_daily_metrics,
    reconcile_row_counts,
)
from clickmill.plans.cleaning.clean import (
    DEFAULT_RULES,
    CleaningRules,
    clean_batches,
    get_passthrough_events,
)
from clickmill.plans.cleaning.publish import publish_batch, publish_days
from clickmill.plans.cleaning.spelling import normalize_event_values
from clickmill.plans.period import RUN_DATE
from clickmill.schemas import (
    ALLOWED_EVENT_VALUES,
    EVENT_COLUMNS,
    EVENT_KEY,
    EVENT_TYPES,
)
from clickmill.sources import batches
from clickmill.sources.metrics import read_daily_metrics, write_daily_metrics
from clickmill.sources.tables import read_table
from clickmill.workspace import new_scratch_path, scratch_scope


def clean_events(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_root: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean a full event export as one batch, publish it and record its metrics."""
    root = output_root or new_scratch_path(spark, "clean-export")
    batch_path = batches.get_batch_path(root, run_date, batches.EXPORT_AREA)
    events = read_table(spark, data_dir, "web_events").select(*EVENT_COLUMNS)
    publish_batch(events, run_date, batch_path, f"{root}/{batches.EXPORT_AREA}", rules)
    return batches.read_batch(spark, batch_path)


def clean_events_guarded(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_root: str | None = None,
) -> DataFrame:
    """Run ``clean_events``, first dropping sessions that mix anonymous and identified rows."""
    return clean_events(
        spark, data_dir, run_date, output_root, CleaningRules(mixed="drop_session")
    )


def clean_events_by_day(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Backfill all daily batches in one job, cleaning each as its nightly run would have."""
    table_path = f"{output_root or new_scratch_path(spark, 'backfill')}/cleaned_events"
    publish_days(read_table(spark, data_dir, "web_events"), table_path)
    return batches.read_daily_partitions(spark, table_path)


def clean_events_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows published without validation because their batch has no anonymous rows."""
    return get_passthrough_events(read_table(spark, data_dir, "web_events"))


def repair_event_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize user ids, session ids and categories, listing the changed columns for each row."""
    return normalize_event_values(read_table(spark, data_dir, "web_events"))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event and user id across all batches, with no other cleaning.

    The row that sorts first is kept for each key.
    """
    return dedupe.dedupe_by_key(read_table(spark, data_dir, "web_events"), EVENT_KEY)


def filter_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows with an allowed traffic source and event type, with no other cleaning."""
    return read_table(spark, data_dir, "web_events").filter(
        has_allowed_values(ALLOWED_EVENT_VALUES)
    )


def rerun_batch_overwrite(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all raw batches, then overwrite the latest with only its valid event types.

    Returns the stored row and session counts per batch date and event type.
    """
    table_path = f"{output_root or new_scratch_path(spark, 'republish')}/raw_events"
    events = read_table(spark, data_dir, "web_events")
    batch_dates = [day for (day,) in events.select("batch_date").distinct().collect()]
    batches.overwrite_daily_partitions(
        events, table_path, batch_dates, rebalance=batches.needs_rebalancing(events)
    )
    if batch_dates:
        valid_events = events.filter(col("event_type").isin(*EVENT_TYPES))
        batches.overwrite_daily_partition(
            valid_events, table_path, max(batch_dates), types_fit=True
        )
    return (
        batches.read_daily_partitions(spark, table_path)
        .groupBy("batch_date", nullif("event_type", lit("")).alias("event_type"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("session_id").alias("sessions"),
        )
    )


def run_metrics(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write daily row and null counts, before and after cleaning, to the metrics table."""
    root = output_root or new_scratch_path(spark, "metrics")
    events = read_table(spark, data_dir, "web_events")
    with scratch_scope(spark):
        write_daily_metrics(compute_daily_metrics(events, clean_batches(events)), root)
    return read_daily_metrics(spark, root)


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's input row count with its duplicate, rejected and output rows."""
    events = read_table(spark, data_dir, "web_events")
    return reconcile_row_counts(events, clean_batches(events))
