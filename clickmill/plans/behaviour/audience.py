"""Audience metrics: active users, cohort retention and approximate rollups."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    trunc,
    when,
)

from clickmill.functions.conditions import all_null, all_not_null
from clickmill.functions.times import utc_date, utc_time
from clickmill.operators.frames import explode_records
from clickmill.operators.intervals import count_daily_coverage
from clickmill.operators.sketches import distinct_sketch, fingerprint, merge_group_key
from clickmill.sources.tables import write_partitions

_DAILY_SUMMARY_SCHEMA = (
    "batch_date date, row_count long, users binary, anonymous_sessions binary"
)


def active_users(
    events: DataFrame,
    first_day: date,
    last_day: date,
    window_days: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Return each day's exact active user count for every trailing window in ``window_days``.

    Each active day starts an interval that lasts for the window length or until the user's next
    active day. A user's intervals never overlap, so counting intervals counts distinct users.
    """
    start = first_day - timedelta(days=max(window_days) - 1)
    end = last_day + timedelta(days=1)
    in_range = (col("created_at") >= utc_time(start)) & (
        col("created_at") < utc_time(end)
    )
    active_days = (
        events.filter(all_not_null("user_id") & in_range)
        .select("user_id", utc_date("created_at").alias("day"))
        .distinct()
        .withColumn(
            "next_day", lead("day").over(Window.partitionBy("user_id").orderBy("day"))
        )
    )
    intervals = {
        f"users_{days}d": (col("day"), least("next_day", date_add("day", days)))
        for days in window_days
    }
    return count_daily_coverage(active_days, intervals, first_day, last_day)


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    week = trunc(utc_date("created_at"), "week").alias("week")
    active_weeks = (
        events.filter(all_not_null("user_id", "created_at"))
        .select("user_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    return (
        active_weeks.groupBy("cohort_week", week_offset)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def store_daily_summaries(events: DataFrame, table_path: str) -> None:
    """Write each batch's row count and audience sketches, overwriting only those partitions."""
    id_hashes = {
        "users": fingerprint(col("user_id")),
        "anonymous_sessions": fingerprint(when(all_null("user_id"), col("session_id"))),
    }
    summaries = (
        events.withColumns({**id_hashes, "group": merge_group_key()})
        .groupBy("batch_date", "group")
        .agg(
            count("*").alias("rows"), *(distinct_sketch(c).alias(c) for c in id_hashes)
        )
        .groupBy("batch_date")
        .agg(
            F.sum("rows").alias("row_count"),
            *(hll_union_agg(c).alias(c) for c in id_hashes),
        )
    )
    write_partitions(summaries, table_path, "batch_date")


def roll_up_summaries(spark: SparkSession, table_path: str) -> DataFrame:
    """Estimate the daily, weekly and monthly audience using only the stored summaries."""
    day = col("batch_date")
    starts = {"day": day, "week": trunc(day, "week"), "month": trunc(day, "month")}
    periods = explode_records(
        {"grain": grain, "period_start": s} for grain, s in starts.items()
    )
    summaries = spark.read.schema(_DAILY_SUMMARY_SCHEMA).parquet(table_path)
    return (
        summaries.select("*", periods)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("users", "anonymous_sessions")
            ),
        )
    )
