"""Event history table, deduplicated across batches by event id and user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date

from clickmill.functions.conditions import all_not_null
from clickmill.operators.dedupe import resolve_duplicate_keys
from clickmill.schemas import EVENT_COLUMNS, EVENT_KEY
from clickmill.sources.keyed_table import KeyedTable


def get_event_history_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the event history table under ``root``."""
    return KeyedTable(spark, f"{root}/event_history", EVENT_KEY)


def merge_deliveries(history: KeyedTable, events: DataFrame) -> None:
    """Merge incoming events into the history. Merges are idempotent and order-independent.

    The row from the latest batch is kept, with ties broken by the non-key columns in ascending
    order. Rows with a null id cannot be deduplicated and are dropped.
    """
    entries = events.filter(all_not_null("id")).select(
        *EVENT_COLUMNS,
        col("batch_date").alias("first_batch_date"),
        col("batch_date").alias("last_batch_date"),
    )
    history.merge(
        entries, lambda df: resolve_duplicate_keys(df, ["id"], _deduplicate_history)
    )


def _deduplicate_history(entries: DataFrame) -> DataFrame:
    non_key_columns = [name for name in EVENT_COLUMNS if name not in EVENT_KEY]
    latest_record = F.min(
        struct((-unix_date("last_batch_date")).alias("age"), *non_key_columns)
    )
    return entries.groupBy(*EVENT_KEY).agg(
        *(latest_record[name].alias(name) for name in non_key_columns),
        F.min("first_batch_date").alias("first_batch_date"),
        F.max("last_batch_date").alias("last_batch_date"),
    )
