"""Shared streaming utilities: a file source, query startup and map-side deduplication."""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickmill.session import set_for_now
from clickmill.sources.filesystem import UNLIMITED_FILE_AGE_OPTIONS

BYTES_PER_TRIGGER = 64 * 2**30

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Serialize startup so that no query reads another's temporary overrides as the session config.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state partitioning options for a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the query
            processes all available data and stops.
        state_partitions: Number of state partitions. Defaults to the session's shuffle partitions.
            Spark fixes this when the query first starts, so choose it for the eventual state size.
    """

    every: str | None = None
    state_partitions: int | None = None


RUN_ONCE = RunOptions()


def read_arrivals(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read Parquet files from ``path``, a directory or glob, as a stream.

    A backlog is processed in micro-batches of at most ``bytes_per_trigger``.
    """
    options = UNLIMITED_FILE_AGE_OPTIONS | {
        "maxBytesPerTrigger": str(bytes_per_trigger)
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    root: str,
    query_name: str,
    run: RunOptions,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<root>/progress/<query_name>``.

    Uses the RocksDB state store by default. Explicit session settings take precedence.
    """
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        # Changelogs make commits cheap, but a short-lived query would stop before snapshotting.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": (
            "true" if run.every else "false"
        ),
        # Tracking row counts for progress metrics would require a read before every write.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    with _QUERY_START_LOCK:
        settings = {
            key: spark.conf.get(key, default) for key, default in defaults.items()
        }
        if run.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(run.state_partitions)
        # The query copies the session config at startup, so the overrides can be temporary.
        with set_for_now(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{root}/progress/{query_name}"
            )


def deduplicate_map_side(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Unlike aggregations, streaming deduplication and joins have no map-side combine, so all
    duplicates of a hot key would be shuffled to one task. This filter reduces them to one per batch
    of thousands of rows. Only the key columns are sent to Python.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(*key_columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_columns[0]))
        indexed_table = pa.table([*key_columns, row_indices], names=[*keys, "_row"])
        first_rows = indexed_table.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["_row_min"].to_numpy()))

    return df.filter(is_first_occurrence.asNondeterministic()(*keys))
