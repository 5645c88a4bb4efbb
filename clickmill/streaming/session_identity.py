"""Streaming session classification to detect sign-ins and mixed sessions as events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.conditions import all_not_null
from clickmill.functions.values import first_non_null_by
from clickmill.sources.keyed_table import KeyedTable
from clickmill.streaming.runner import RUN_ONCE, RunOptions, start

_QUERY_NAME = "session_identity"
_SCHEMA = """
    session_id string, identity string, user_id string, row_count long, first_seen timestamp,
    last_seen timestamp
"""


def session_identity(events: DataFrame) -> DataFrame:
    """Label each session anonymous, known or mixed, with its first user, row count and time range.

    State has a fixed size per session and is partially aggregated before the shuffle.
    """
    identity = (
        when(count("user_id") == 0, "anonymous")
        .when(count("user_id") == count("*"), "known")
        .otherwise("mixed")
    )
    return (
        events.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            identity.alias("identity"),
            first_non_null_by("user_id", "sequence_number", "id").alias("user_id"),
            count("*").alias("row_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def get_session_identity_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the session identity table, keyed by ``session_id``."""
    return KeyedTable(spark, f"{root}/{_QUERY_NAME}", ["session_id"], _SCHEMA)


def start_session_identity(
    events: DataFrame, root: str, run: RunOptions = RUN_ONCE
) -> StreamingQuery:
    """Start a query that upserts only the sessions updated by each micro-batch."""
    spark = events.sparkSession
    update_writer = session_identity(events).writeStream.outputMode("update")
    writer = update_writer.foreachBatch(get_session_identity_table(spark, root).upsert)
    return start(spark, writer, root, _QUERY_NAME, run)
