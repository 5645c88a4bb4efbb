"""Data quality checks for raw events: nulls, duplicates, sequence gaps and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    struct,
    unix_date,
)

from clickmill.functions.conditions import null_as_false, all_not_null
from clickmill.functions.times import utc_date
from clickmill.operators.ordering import with_lead
from clickmill.operators.profiling import null_profile
from clickmill.operators.skew import KeyDistribution
from clickmill.operators.validation import count_domain_violations
from clickmill.schemas import ALLOWED_EVENT_VALUES, EVENT_COLUMNS
from clickmill.workspace import materialize


def find_disallowed_values(events: DataFrame) -> DataFrame:
    """Count the traffic sources and event types that cleaning drops, with their batch date range."""
    return count_domain_violations(
        events,
        {
            name: col(name).isin(*values)
            for name, values in ALLOWED_EVENT_VALUES.items()
        },
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
    )


def detect_null_rate_drift(
    events: DataFrame,
    baseline_days: int = 7,
    min_rate: float = 0.05,
    factor: float = 2.0,
) -> DataFrame:
    """Compare each batch's per-column null rate with a baseline over the preceding calendar days.

    A column has drifted if its rate is above ``min_rate`` and above ``factor`` times the baseline.
    """
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(unix_date("batch_date"))
        .rangeBetween(-baseline_days, -1)
    )
    rate = col("null_count") / col("row_count")
    baseline = F.sum("null_count").over(baseline_window) / F.sum("row_count").over(
        baseline_window
    )
    return null_profile(events, ["batch_date"]).select(
        "batch_date",
        "column_name",
        "null_count",
        rate.alias("null_rate"),
        baseline.alias("baseline_rate"),
        null_as_false((rate > min_rate) & (rate > baseline * factor)).alias("drifted"),
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Find duplicate event ids and summarise how their rows differ.

    ``variants`` counts the distinct rows across all event columns, and ``survivors`` counts the rows
    that would remain after daily deduplication. Duplicates are detected on the id column first, so
    only that small subset of rows is compared in full.
    """
    events_with_id = events.filter(all_not_null("id"))
    duplicate_ids = materialize(
        events_with_id.groupBy("id").count().filter(col("count") > 1)
    )
    duplicates = KeyDistribution(duplicate_ids, ["id"], "count").join(
        events_with_id, duplicate_ids, "left_semi"
    )
    return duplicates.groupBy("id").agg(
        count("*").alias("copies"),
        count_distinct(struct(*EVENT_COLUMNS)).alias("variants"),
        count_distinct(struct("user_id")).alias("user_variants"),
        count_distinct("batch_date").alias("batches"),
        count_distinct(struct("batch_date", "user_id")).alias("survivors"),
    )


def find_sequence_violations(events: DataFrame) -> DataFrame:
    """Find sessions with sequence gaps, reused sequence numbers or out-of-order timestamps.

    Sequence numbers should be consecutive from 1. A number is missing if it is absent and below the
    session's maximum, reused if it has multiple event ids, and a time reversal if its earliest
    timestamp precedes that of the next lower number.
    """
    sequence_stats = (
        events.filter(all_not_null("session_id") & (col("sequence_number") >= 1))
        .groupBy("session_id", "sequence_number")
        .agg(
            (F.min("id") < F.max("id")).alias("reused"),
            F.min("created_at").alias("time"),
        )
    )
    return (
        with_lead(sequence_stats, "session_id", "sequence_number", "time", "next_time")
        .groupBy("session_id")
        .agg(
            count("*").alias("numbers"),
            (F.max("sequence_number") - count("*")).alias("missing_numbers"),
            count_if("reused").alias("reused_numbers"),
            count_if(col("next_time") < col("time")).alias("time_reversals"),
        )
        .filter(greatest("missing_numbers", "reused_numbers", "time_reversals") > 0)
    )


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Count events by event date and arrival lag in days, with the cumulative share per date.

    Events are deduplicated by id, using the earliest event time and the earliest batch date.
    """
    event_date = utc_date(F.min("created_at"))
    first_arrivals = (
        events.filter(all_not_null("id", "created_at"))
        .groupBy("id")
        .agg(
            event_date.alias("event_date"),
            datediff(F.min("batch_date"), event_date).alias("lag_days"),
        )
    )
    date_window = Window.partitionBy("event_date")
    cumulative_share = F.sum("events").over(date_window.orderBy("lag_days")) / F.sum(
        "events"
    ).over(date_window)
    return (
        first_arrivals.groupBy("event_date", "lag_days")
        .agg(count("*").alias("events"))
        .withColumn("arrived_share", cumulative_share)
    )
