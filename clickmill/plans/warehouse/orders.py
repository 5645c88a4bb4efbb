"""Current order state: an initial snapshot with the change log applied to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from clickmill.operators.dedupe import first_per_key
from clickmill.sources.keyed_table import KeyedTable


def get_orders_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the current orders table under ``root``."""
    return KeyedTable(spark, f"{root}/orders", ["order_id"])


def initialize_orders(table: KeyedTable, orders: DataFrame) -> None:
    """Write ``orders`` as the initial snapshot, unless the table already exists."""
    if table.version() is None:
        null_metadata = {
            "change_id": lit(None).cast("long"),
            "changed_at": lit(None).cast("timestamp"),
        }
        table.replace(orders.withColumns(null_metadata))


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per order. Snapshot rows have a null ``changed_at`` and rank last."""
    newest_first = [desc_nulls_last("changed_at"), desc_nulls_last("change_id")]
    return first_per_key(states, ["order_id"], newest_first)


def upsert_order_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Upsert order changes. Duplicate or late-arriving changes never overwrite newer ones."""
    table.merge(changes, latest_states)
