"""Stream-stream join of purchase events to their resulting orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.conditions import all_not_null
from clickmill.functions.times import epoch_period_index, seconds_between
from clickmill.functions.values import is_event
from clickmill.streaming.runner import RUN_ONCE, RunOptions, start, deduplicate_map_side

MAX_DELAY_SECONDS = 60
# Number of salt buckets per (user, minute) join key. Checkpointed state depends on this value.
LANES = 1024

_QUERY_NAME = "purchase_matches"
_MATCH_SCHEMA = "event_id long, order_id long, user_id long, ordered_at timestamp"


def match_purchases(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return distinct purchase-order pairs where the same user ordered at most a minute later.

    Each order is compared only with purchases from the same or the previous minute. The join key is
    salted with a hash of the event ID (``lane``) to spread a hot key across tasks. Orders are
    replicated only to the salt buckets in use, which for most users is just one.
    """
    purchases_df = events.filter(
        is_event("purchase") & all_not_null("id", "user_id", "created_at")
    ).select(
        col("id").alias("event_id"),
        col("user_id").alias("buyer"),
        col("created_at").alias("purchased_at"),
        epoch_period_index("created_at", MAX_DELAY_SECONDS).alias("minute"),
        pmod(xxhash64("id"), lit(LANES)).alias("lane"),
    )
    order_minute = epoch_period_index("created_at", MAX_DELAY_SECONDS)
    exploded_orders_df = orders.filter(all_not_null("user_id", "created_at")).select(
        "order_id",
        "user_id",
        col("created_at").alias("ordered_at"),
        col("user_id").cast("string").alias("buyer"),
        explode(array(order_minute - 1, order_minute)).alias("minute"),
    )
    salted_join_keys = ["buyer", "minute", "lane"]
    active_salts_df = deduplicate_map_side(
        purchases_df.select(*salted_join_keys), salted_join_keys
    ).dropDuplicates()
    return (
        exploded_orders_df.join(active_salts_df, ["buyer", "minute"])
        .join(
            deduplicate_map_side(purchases_df, ["event_id", "buyer", "purchased_at"]),
            salted_join_keys,
        )
        .filter(
            seconds_between("purchased_at", "ordered_at").between(0, MAX_DELAY_SECONDS)
        )
        .select("event_id", "order_id", "user_id", "ordered_at")
        .dropDuplicates(["event_id", "order_id"])
    )


def start_purchase_match(
    events: DataFrame, orders: DataFrame, root: str, run: RunOptions = RUN_ONCE
) -> StreamingQuery:
    """Start a query that appends each match once both sides have arrived, in either order."""
    writer = match_purchases(events, orders).writeStream.format("parquet")
    return start(
        events.sparkSession,
        writer.option("path", f"{root}/{_QUERY_NAME}"),
        root,
        _QUERY_NAME,
        run,
    )


def read_purchase_matches(spark: SparkSession, root: str) -> DataFrame:
    """Read the purchase matches written so far."""
    return spark.read.schema(_MATCH_SCHEMA).parquet(f"{root}/{_QUERY_NAME}")
