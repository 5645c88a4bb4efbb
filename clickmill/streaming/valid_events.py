"""Streaming validation and deduplication that makes events available before the nightly run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.conditions import has_allowed_values
from clickmill.schemas import ALLOWED_EVENT_VALUES, DELIVERED_EVENT_SCHEMA, EVENT_KEY
from clickmill.streaming.runner import RUN_ONCE, RunOptions, start, deduplicate_map_side

_QUERY_NAME = "valid_events"


def start_valid_events(
    events: DataFrame, root: str, run: RunOptions = RUN_ONCE
) -> StreamingQuery:
    """Append the first valid occurrence of each event to Parquet, partitioned by event type."""
    valid_df = events.filter(has_allowed_values(ALLOWED_EVENT_VALUES))
    deduplicated_df = deduplicate_map_side(valid_df, EVENT_KEY).dropDuplicates(
        list(EVENT_KEY)
    )
    writer = deduplicated_df.writeStream.format("parquet").partitionBy("event_type")
    return start(
        events.sparkSession,
        writer.option("path", f"{root}/{_QUERY_NAME}"),
        root,
        _QUERY_NAME,
        run,
    )


def read_valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the valid events written so far."""
    events_df = spark.read.schema(DELIVERED_EVENT_SCHEMA).parquet(
        f"{root}/{_QUERY_NAME}"
    )
    return events_df.select(*DELIVERED_EVENT_SCHEMA.names)
