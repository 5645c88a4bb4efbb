"""Cleaning metrics and row count reconciliation for each daily batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, when

from clickmill.functions.conditions import null_as_false
from clickmill.functions.values import total
from clickmill.operators.frames import explode_records, union_labelled
from clickmill.operators.profiling import compute_table_metrics
from clickmill.plans.cleaning.clean import CleaningResult
from clickmill.schemas import EVENT_TYPES, TRAFFIC_SOURCES


def compute_daily_metrics(events: DataFrame, result: CleaningResult) -> DataFrame:
    """Return daily row and null counts for the ``raw`` and ``cleaned`` stages, including zeros."""
    stages = {"raw": events, "cleaned": result.events}
    metrics = union_labelled(
        "stage",
        {
            stage: compute_table_metrics(df, ["batch_date"])
            for stage, df in stages.items()
        },
    )
    # Always emit both stages, so that a day with no rows left after cleaning reports zeros.
    stage_records = explode_records(
        {"stage": stage, "value": total(when(col("stage") == stage, col("value")))}
        for stage in stages
    )
    return metrics.groupBy("batch_date", "metric", "column_name").agg(stage_records)


def reconcile_row_counts(events: DataFrame, result: CleaningResult) -> DataFrame:
    """Break down daily ``rows_in`` into duplicates, invalid sources and types, and ``rows_out``."""
    is_valid_source = null_as_false(col("traffic_source").isin(*TRAFFIC_SOURCES))
    is_valid_type = null_as_false(col("event_type").isin(*EVENT_TYPES))
    input_counts = events.groupBy("batch_date").agg(count("*").alias("rows_in"))
    validation_counts = result.deduplicated.groupBy("batch_date").agg(
        count("*").alias("unique_rows"),
        count_if(~is_valid_source).alias("bad_source"),
        count_if(is_valid_source & ~is_valid_type).alias("bad_type"),
    )
    unique_rows = coalesce("unique_rows", "rows_in")
    return (
        input_counts.join(validation_counts, "batch_date", "left")
        .fillna(0, ["bad_source", "bad_type"])
        .select(
            "batch_date",
            "rows_in",
            (col("rows_in") - unique_rows).alias("duplicates"),
            "bad_source",
            "bad_type",
            (unique_rows - col("bad_source") - col("bad_type")).alias("rows_out"),
        )
    )
