"""Attribute orders to the sessions that led to them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, unix_micros, when

from clickmill.functions.conditions import all_not_null
from clickmill.functions.times import seconds_between
from clickmill.operators.ordering import min_before, scan_groups
from clickmill.schemas import TRAFFIC_SOURCES


def attribute_last_touch(
    orders: DataFrame, events: DataFrame, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Return the session, source and time of the buyer's last event at or before each order.

    Only events within ``lookback`` count. Timestamp ties are broken by the smallest session id,
    then source. To avoid joining orders to events, both are unioned into one timeline per user,
    and a running aggregate carries the latest touchpoint forward.
    """
    touchpoints = events.filter(
        all_not_null("user_id", "session_id", "created_at")
        & col("traffic_source").isin(*TRAFFIC_SOURCES)
    ).select("user_id", "created_at", "session_id", "traffic_source")
    purchases = orders.select(col("user_id").cast("string"), "created_at", "order_id")
    touchpoint = struct(
        (-unix_micros("created_at")).alias("age"),
        "session_id",
        "traffic_source",
        col("created_at").alias("touched_at"),
    )
    # Events have a null order id, so they sort before orders with the same timestamp.
    timeline = scan_groups(
        touchpoints.unionByName(purchases, allowMissingColumns=True),
        ["user_id"],
        ["created_at", "order_id"],
        best=min_before(when(all_not_null("session_id"), touchpoint)),
    )
    within_lookback = (
        seconds_between("best.touched_at", "created_at") <= lookback.total_seconds()
    )
    return timeline.filter(all_not_null("order_id")).select(
        "order_id",
        *(
            when(within_lookback, col("best")[name]).alias(name)
            for name in ("session_id", "traffic_source", "touched_at")
        ),
    )
