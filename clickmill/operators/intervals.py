"""Date spines and daily counts of active date intervals."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, least, lit, when

from clickmill.operators.frames import explode_records


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, output_col: str = "day"
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(start_date), col("id").cast("int")).alias(output_col)
    )


def count_daily_coverage(
    df: DataFrame,
    intervals: Mapping[str, tuple[Column, Column]],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count the rows whose named interval covers each ``day`` in the inclusive date range.

    Intervals are half-open: ``[start, end)``. A null start makes one empty and a null end makes it
    unbounded. To avoid a range join, each interval emits +1 on its start date and -1 on its end
    date, and a running sum of these deltas over the date spine gives the counts.
    """
    exclusive_end = lit(end_date + timedelta(days=1))
    exploded_intervals = explode_records(
        {"name": name, "start": start, "end": least(end, exclusive_end)}
        for name, (start, end) in intervals.items()
    )
    endpoints = explode_records(
        [{"day": col("start"), "step": 1}, {"day": col("end"), "step": -1}]
    )
    deltas = (
        df.select(exploded_intervals)
        .filter(col("start") < col("end"))
        .select("name", endpoints)
        .withColumn("day", greatest("day", lit(start_date)))
    )
    zero_deltas = build_date_spine(df.sparkSession, start_date, end_date).select(
        "day", explode_records({"name": name, "step": 0} for name in intervals)
    )
    running_window = Window.partitionBy("name").orderBy("day")
    return (
        deltas.unionByName(zero_deltas)
        .filter(col("day") <= end_date)
        .groupBy("name", "day")
        .agg(F.sum(F.sum("step")).over(running_window).alias("covered"))
        .groupBy("day")
        .agg(
            *(F.max(when(col("name") == n, col("covered"))).alias(n) for n in intervals)
        )
    )
