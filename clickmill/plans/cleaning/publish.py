"""Clean and publish events. Jobs are idempotent: a rerun overwrites the previous output."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.operators.profiling import WriteProfile, compute_table_metrics
from clickmill.parallel import run_in_parallel
from clickmill.plans.cleaning.clean import (
    DEFAULT_RULES,
    CleaningResult,
    CleaningRules,
    clean_batches,
)
from clickmill.plans.identity.imputation import assign_single_batch, get_batch_date
from clickmill.sources.batches import (
    all_event_types_partition_safe,
    write_batch,
    overwrite_daily_partitions,
)
from clickmill.sources.metrics import write_stage_metrics
from clickmill.workspace import scratch_scope


def publish_batch(
    events: DataFrame,
    run_date: date,
    output_path: str,
    metrics_root: str,
    rules: CleaningRules = DEFAULT_RULES,
    raw_metrics: DataFrame | None = None,
) -> int:
    """Clean ``events`` as one batch, write it to ``output_path`` and return the output row count.

    Row and null counts before and after cleaning are written under ``metrics_root``. Pass
    precomputed ``raw_metrics`` to avoid an extra scan of the raw events.
    """
    spark = events.sparkSession
    batch_date = get_batch_date(run_date)

    def write_raw_metrics() -> None:
        metrics = compute_table_metrics(events) if raw_metrics is None else raw_metrics
        write_stage_metrics(metrics, metrics_root, "raw", batch_date)

    def clean_and_write() -> int:
        batch = assign_single_batch(events, run_date)
        result = clean_batches(batch, rules)
        profile = WriteProfile(result.events.drop("batch_date"))
        write_batch(
            profile.rows,
            output_path,
            _event_types_are_partition_safe(batch, result, rules),
        )
        write_stage_metrics(profile.metrics(), metrics_root, "cleaned", batch_date)
        return profile.row_count()

    with scratch_scope(spark):
        _, rows_written = run_in_parallel(spark, write_raw_metrics, clean_and_write)
    return rows_written


def publish_days(
    events: DataFrame, table_path: str, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Clean each ``batch_date`` of ``events`` and overwrite its partition in ``table_path``."""
    with scratch_scope(events.sparkSession):
        result = clean_batches(events, rules, by_day=True)
        partition_safe = _event_types_are_partition_safe(events, result, rules)
        overwrite_daily_partitions(
            result.events, table_path, result.days, partition_safe, rebalance=False
        )


def _event_types_are_partition_safe(
    events: DataFrame, result: CleaningResult, rules: CleaningRules
) -> bool:
    """Return whether all published event types are valid partition directory names.

    Only rows that are not validated against an allowlist are scanned.
    """
    if "event_type" not in rules.allowed_values:
        return all_event_types_partition_safe(events)
    passthrough_events = events.filter(col("batch_date").isin(result.untouched_days))
    return not result.untouched_days or all_event_types_partition_safe(
        passthrough_events
    )
