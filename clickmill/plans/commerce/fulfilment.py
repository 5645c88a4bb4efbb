"""Order backlog and fulfilment duration metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, when

from clickmill.functions.conditions import all_not_null
from clickmill.functions.times import SECONDS_PER_HOUR, seconds_between, utc_date
from clickmill.functions.values import is_cancelled
from clickmill.operators.frames import explode_records
from clickmill.operators.intervals import count_daily_coverage
from clickmill.operators.quantiles import exact_percentiles
from clickmill.operators.skew import lookup_join

# Start and end timestamp columns for each fulfilment leg.
FULFILMENT_LEGS = {
    "ship": ("created_at", "shipped_at"),
    "deliver": ("shipped_at", "delivered_at"),
    "return": ("delivered_at", "returned_at"),
}


def compute_daily_backlog(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the non-cancelled orders awaiting shipment or in transit at the end of each day.

    An order awaits shipment from creation until it is shipped or delivered. It is in transit from
    the later of creation and shipment until delivery. Day boundaries are in UTC.
    """
    created, shipped, delivered = map(
        utc_date, ("created_at", "shipped_at", "delivered_at")
    )
    intervals = {
        "awaiting_shipment": (created, least(shipped, delivered)),
        "in_transit": (
            when(shipped.isNotNull(), greatest(created, shipped)),
            delivered,
        ),
    }
    valid_orders = orders.filter(all_not_null("created_at") & ~is_cancelled())
    return count_daily_coverage(valid_orders, intervals, start_date, end_date)


def summarize_leg_durations(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each leg's mean, exact median and exact p95 duration in hours, per warehouse.

    A leg is included only if both timestamps are set and its duration is non-negative. Unknown
    products are grouped under a null ``distribution_center_id``.
    """
    warehouses = products.select(
        col("id").alias("product_id"), "distribution_center_id"
    )
    legs = explode_records(
        {"leg": leg, "hours": seconds_between(start_col, end_col) / SECONDS_PER_HOUR}
        for leg, (start_col, end_col) in FULFILMENT_LEGS.items()
    )
    durations = (
        lookup_join(items, warehouses, ["product_id"])
        .select("distribution_center_id", legs)
        .filter(col("hours") >= 0)
    )
    return exact_percentiles(
        durations,
        ["distribution_center_id", "leg"],
        "hours",
        {"median_hours": 0.5, "p95_hours": 0.95},
    ).withColumnsRenamed({"count": "items", "mean": "mean_hours"})
