"""Streaming traffic counts and data quality metrics by event hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.conditions import has_allowed_values, all_null, all_not_null
from clickmill.functions.times import utc_hour
from clickmill.schemas import ALLOWED_EVENT_VALUES
from clickmill.sources.keyed_table import KeyedTable
from clickmill.streaming.runner import RUN_ONCE, RunOptions, start

_QUERY_NAME = "hourly_quality"
_SCHEMA = """
    hour_start timestamp, row_count long, anonymous_rows long, sessionless_rows long,
    valid_rows long
"""


def hourly_quality(events: DataFrame) -> DataFrame:
    """Count total, anonymous, sessionless and valid rows per UTC hour."""
    return (
        events.filter(all_not_null("created_at"))
        .groupBy(utc_hour("created_at").alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(all_null("user_id")).alias("anonymous_rows"),
            count_if(all_null("session_id")).alias("sessionless_rows"),
            count_if(has_allowed_values(ALLOWED_EVENT_VALUES)).alias("valid_rows"),
        )
    )


def get_hourly_quality_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the keyed table that stores the hourly counts."""
    return KeyedTable(
        spark, f"{root}/{_QUERY_NAME}", ["hour_start"], _SCHEMA, ranged=False
    )


def start_hourly_quality(
    events: DataFrame, root: str, run: RunOptions = RUN_ONCE
) -> StreamingQuery:
    """Start a query that upserts the hourly counts. Late rows update their event-time hour."""
    spark = events.sparkSession
    update_writer = hourly_quality(events).writeStream.outputMode("update")
    writer = update_writer.foreachBatch(get_hourly_quality_table(spark, root).upsert)
    return start(spark, writer, root, _QUERY_NAME, run)
