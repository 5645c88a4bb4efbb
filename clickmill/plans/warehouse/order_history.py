"""SCD Type 2 order history: every state of each order, with its validity interval.

The table has one row per order and change timestamp. A no-op change creates no new version, but is
retained with a null ``version`` because a late-arriving change may fall between it and the prior row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when

from clickmill.functions.conditions import all_not_null
from clickmill.operators.dedupe import first_per_key
from clickmill.operators.ordering import max_before, scan_groups, sum_before
from clickmill.operators.skew import lookup_join
from clickmill.schemas import ORDER
from clickmill.sources.keyed_table import KeyedTable, build_key_range_filter
from clickmill.workspace import materialize, scratch_scope

_STATE_COLUMNS = ORDER.names[1:]


def get_order_history_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the order history table under ``root``."""
    return KeyedTable(spark, f"{root}/order_history", ["order_id", "valid_from"])


def initialize_history(table: KeyedTable, orders: DataFrame) -> None:
    """Write ``orders`` as version 1 with a null ``valid_from``, unless the table already exists."""
    if table.version() is None:
        metadata_types = {
            "change_id": "long",
            "valid_from": "timestamp",
            "valid_to": "timestamp",
        }
        null_metadata = {
            name: lit(None).cast(dtype) for name, dtype in metadata_types.items()
        }
        table.replace(orders.withColumns({"version": lit(1), **null_metadata}))


def merge_into_history(table: KeyedTable, changes: DataFrame) -> None:
    """Merge changes and recompute versions for the affected orders only.

    Changes with the same order and timestamp are deduplicated, keeping the highest ``change_id``.
    Merges are idempotent and order-independent.
    """
    incoming = changes.withColumnRenamed("changed_at", "valid_from")
    with scratch_scope(table.spark):
        affected_ids = materialize(incoming.select("order_id").distinct())
        history_in_range = (
            table.read()
            .filter(build_key_range_filter(affected_ids))
            .select(*incoming.columns)
        )
        states = lookup_join(
            history_in_range, affected_ids, ["order_id"], "left_semi"
        ).unionByName(incoming)
        deduplicated = materialize(
            first_per_key(states, table.keys, [desc("change_id")])
        )
        table.upsert(_assign_versions(deduplicated))


def read_order_versions(table: KeyedTable) -> DataFrame:
    """Return one row per order version, valid from ``valid_from`` until ``valid_to``."""
    versions = table.read().filter(all_not_null("version"))
    return versions.select(
        "order_id", "version", *_STATE_COLUMNS, "valid_from", "valid_to"
    )


def _assign_versions(states: DataFrame) -> DataFrame:
    state = struct(*_STATE_COLUMNS)
    timestamped_state = struct("valid_from", state.alias("state"))
    with_previous = scan_groups(
        states, ["order_id"], ["valid_from"], previous=max_before(timestamped_state)
    )
    state_changed = ~state.eqNullSafe(col("previous.state"))
    with_change_flag = materialize(
        with_previous.withColumn("opens", state_changed).drop("previous")
    )

    prior_version_count = sum_before(col("opens").cast("int"))
    with_prior_count = scan_groups(
        with_change_flag, ["order_id"], ["valid_from"], earlier=prior_version_count
    )
    version = when(col("opens"), col("earlier") + 1).cast("int").alias("version")
    versioned = materialize(with_prior_count.select(*states.columns, version))
    end_times = versioned.filter("version > 1").select(
        "order_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return lookup_join(versioned, end_times, ["order_id", "version"])
