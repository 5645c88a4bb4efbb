"""Read and write published events as Parquet, partitioned by day and then by event type.

The nightly job writes each day to its own directory, ``cleaned_events_batch_<day>``. Multi-day jobs
write a single table with ``batch_date=<day>`` partitions instead.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    octet_length,
    regexp_count,
    spark_partition_id,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructType

from clickmill.functions.conditions import all_null
from clickmill.operators.frames import create_empty_df
from clickmill.parallel import run_in_parallel
from clickmill.schemas import DELIVERED_EVENT_SCHEMA, EVENT_SCHEMA
from clickmill.sources.filesystem import exists
from clickmill.sources.tables import write_partitions, write_table
from clickmill.workspace import materialize, scratch_scope

# Full exports and their metrics are stored separately from those of the nightly runs.
EXPORT_AREA = "cleaned_data"

# Not every string is a safe partition value: Spark writes empty strings to the null partition, and
# directory names are limited to 255 bytes, with three per escaped character. Rows with an unsafe
# event type go to the null partition and keep the original value in this column, which is only
# written for batches that contain such rows.
_VERBATIM_TYPE_COLUMN = "verbatim_event_type"
_NULL_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")
_MAX_PARTITION_VALUE_BYTES = 255 - len("event_type=")
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


def get_batch_path(root: str, day: date | str, subdir: str = "events_output") -> str:
    """Return the output path for a day's cleaned events."""
    return f"{root}/{subdir}/cleaned_events_batch_{day}"


def write_batch(events: DataFrame, path: str, types_fit: bool | None = None) -> None:
    """Overwrite ``path`` with ``events``, partitioned by event type."""
    write_table(_encode_event_type(events, types_fit), path, "event_type")


def read_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read the events written to ``path`` by ``write_batch``."""
    return _decode_event_type(
        spark.read.schema(_build_storage_schema(EVENT_SCHEMA)).parquet(path),
        EVENT_SCHEMA,
    )


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Read all daily batches published under ``root``, adding their ``batch_date``."""
    batch_glob = get_batch_path(root, "*")
    if not exists(spark, batch_glob):
        return create_empty_df(spark, DELIVERED_EVENT_SCHEMA)
    reader = spark.read.schema(_build_storage_schema(EVENT_SCHEMA)).option(
        "ignoreInvalidPartitionPaths", "true"
    )
    batch_dir = substring_index(substring_index("_metadata.file_path", "/", -3), "/", 1)
    batch_date = substring_index(batch_dir, "_", -1).cast("date")
    return _decode_event_type(
        reader.parquet(batch_glob).withColumn("batch_date", batch_date),
        DELIVERED_EVENT_SCHEMA,
    )


def overwrite_daily_partitions(
    events: DataFrame,
    table_path: str,
    days: Collection[date],
    types_fit: bool | None = None,
    rebalance: bool = True,
) -> None:
    """Overwrite the partitions for ``days`` with ``events``, leaving other days unchanged.

    A single dynamic partition overwrite replaces every partition that has new rows. This leaves a
    stale partition when a day no longer has an event type, so such days are then fully rewritten.

    With ``rebalance``, rows are first shuffled by the partition columns to avoid every task writing
    a small file to every partition.
    """
    spark = events.sparkSession
    partition_cols = ["batch_date", "event_type"]
    existing_partitions = set()
    if exists(spark, table_path):
        stored_df = (
            spark.read.schema(DELIVERED_EVENT_SCHEMA)
            .parquet(table_path)
            .select(*partition_cols)
        )
        existing_partitions = set(
            stored_df.filter(col("batch_date").isin(*days)).distinct().collect()
        )

    encoded_df = _encode_event_type(events, types_fit)
    if rebalance:
        encoded_df = encoded_df.hint("rebalance", *partition_cols)
    observation = Observation()
    if existing_partitions:
        encoded_df = encoded_df.observe(
            observation, collect_set(struct(*partition_cols)).alias("folders")
        )
    write_partitions(encoded_df, table_path, *partition_cols)

    if existing_partitions and (
        stale_partitions := existing_partitions - set(observation.get["folders"])
    ):
        _drop_partitions(spark, table_path, stale_partitions)


def _drop_partitions(
    spark: SparkSession, table_path: str, partitions: Collection[Row]
) -> None:
    """Drop partitions by rewriting their days from the other stored rows, without recomputing."""

    def rewrite_day(day: date) -> None:
        stored_df = spark.read.schema(_build_storage_schema(EVENT_SCHEMA)).parquet(
            f"{table_path}/batch_date={day}"
        )
        stale_types = [
            partition.event_type
            for partition in partitions
            if partition.batch_date == day
        ]
        is_stale_null = all_null("event_type") & (None in stale_types)
        is_stale = coalesce(col("event_type").isin(stale_types), is_stale_null)
        write_batch(
            materialize(_decode_event_type(stored_df.filter(~is_stale), EVENT_SCHEMA)),
            f"{table_path}/batch_date={day}",
        )

    with scratch_scope(spark):
        run_in_parallel(
            spark,
            *(partial(rewrite_day, day) for day in {p.batch_date for p in partitions}),
        )


def needs_rebalancing(events: DataFrame) -> bool:
    """Return whether days are scattered across Spark partitions, or there are too few partitions.

    A large table in arrival order has neither problem and can be written without a shuffle.
    """
    partition_days_df = events.select(
        spark_partition_id().alias("partition"), "batch_date"
    ).distinct()
    num_partitions = count_distinct("partition")
    num_days = count_distinct("batch_date")
    is_scattered = count("*") > 2 * (num_partitions + num_days)
    too_few_partitions = (
        num_partitions < events.sparkSession.sparkContext.defaultParallelism
    )
    return partition_days_df.agg(is_scattered | too_few_partitions).first()[0]


def overwrite_daily_partition(
    events: DataFrame, table_path: str, day: date, types_fit: bool | None = None
) -> None:
    """Overwrite the partition for ``day`` with that day's rows from ``events``."""
    day_df = events.filter(col("batch_date") == day).drop("batch_date")
    write_batch(day_df, f"{table_path}/batch_date={day}", types_fit)


def read_daily_partitions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the events written to ``table_path`` by ``overwrite_daily_partitions``."""
    return _decode_event_type(
        spark.read.schema(_build_storage_schema(DELIVERED_EVENT_SCHEMA)).parquet(
            table_path
        ),
        DELIVERED_EVENT_SCHEMA,
    )


def _build_storage_schema(schema: StructType) -> StructType:
    return StructType(list(schema)).add(_VERBATIM_TYPE_COLUMN, StringType())


def all_event_types_partition_safe(events: DataFrame) -> bool:
    """Return whether every event type is a safe partition value.

    Writers run this check unless ``types_fit`` is provided.
    """
    return events.filter(_is_unsafe_partition_value()).isEmpty()


def _is_unsafe_partition_value() -> Column:
    event_type = col("event_type")
    escaped_bytes = octet_length(event_type) + 2 * regexp_count(
        event_type, lit(_PARTITION_ESCAPE_PATTERN)
    )
    is_too_long = escaped_bytes > _MAX_PARTITION_VALUE_BYTES
    return (
        event_type.isin(*_NULL_PARTITION_VALUES)
        | event_type.contains("\0")
        | is_too_long
    )


def _encode_event_type(events: DataFrame, types_fit: bool | None) -> DataFrame:
    if all_event_types_partition_safe(events) if types_fit is None else types_fit:
        return events
    event_type = col("event_type")
    is_unsafe = _is_unsafe_partition_value()
    return events.withColumns(
        {
            "event_type": when(~is_unsafe, event_type),
            _VERBATIM_TYPE_COLUMN: when(is_unsafe, event_type),
        }
    )


def _decode_event_type(stored_df: DataFrame, schema: StructType) -> DataFrame:
    decoded_df = stored_df.withColumn(
        "event_type", coalesce("event_type", _VERBATIM_TYPE_COLUMN)
    )
    return decoded_df.select(*schema.names)
