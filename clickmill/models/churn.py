"""Churn: users who were active in the two weeks before a cutoff and not in the two weeks after."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from clickmill.functions.conditions import all_null, all_not_null
from clickmill.functions.synthetic_ids import is_synthetic
from clickmill.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    utc_date,
    utc_time,
)
from clickmill.functions.values import is_event
from clickmill.models import classifier
from clickmill.schemas import TRAFFIC_SOURCES

PERIOD = timedelta(days=14)


def build_activity_features(cleaned_events: DataFrame, as_of: date) -> DataFrame:
    """Aggregate events into one row of activity features per real or synthetic user."""
    event_date = utc_date("created_at")
    return (
        cleaned_events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            is_synthetic("user_id").alias("synthetic"),
            count("*").alias("events"),
            *(
                count_if(is_event(t)).alias(f"{t}s")
                for t in ("cart", "purchase", "cancel")
            ),
            count_distinct("session_id").alias("sessions"),
            count_distinct(event_date).alias("active_days"),
            datediff(lit(as_of), F.max(event_date)).alias("days_since_last"),
        )
    )


def build_churn_examples(
    events: DataFrame, users: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Build point-in-time ``features`` and a ``churned`` label for users active before the cutoff.

    To prevent leakage, features use only data from before the cutoff. This excludes order status,
    which reflects the current state, and any account, order or return without an earlier timestamp.
    """
    cutoff_ts = utc_time(cutoff)
    accounts = users.filter(col("created_at") < cutoff_ts).select(
        col("id").cast("string").alias("user_id"),
        col("created_at").alias("signed_up_at"),
        col("traffic_source").alias("signup_source"),
    )
    order_stats = (
        orders.filter(col("created_at") < cutoff_ts)
        .groupBy(col("user_id").cast("string").alias("user_id"))
        .agg(
            count("*").alias("orders"),
            count_if(col("returned_at") < cutoff_ts).alias("returns"),
            F.max("created_at").alias("last_ordered_at"),
        )
    )

    def days_since(col_name: str) -> Column:
        return seconds_between(col_name, cutoff_ts) / SECONDS_PER_DAY

    count_cols = [
        "events",
        "sessions",
        "active_days",
        "recent_days",
        "carts",
        "orders",
        "returns",
    ]
    features = {
        **{name: log1p(name) for name in count_cols},
        "days_silent": days_since("last_seen"),
        "days_since_first_seen": days_since("first_seen"),
        "account_age": log1p(days_since("signed_up_at")),
        "no_account": all_null("signed_up_at"),
        "order_age": log1p(days_since("last_ordered_at")),
        "no_order": all_null("orders"),
        **classifier.one_hot_encode("signup", col("signup_source"), TRAFFIC_SOURCES),
    }
    return (
        _aggregate_activity_around_cutoff(events, cutoff)
        .join(accounts, "user_id", "left")
        .join(order_stats, "user_id", "left")
        .select("user_id", "churned", classifier.assemble_features(features))
    )


def train_model(examples: DataFrame, model_path: str) -> None:
    """Fit the model on the output of ``build_churn_examples`` and save it."""
    classifier.train(examples, "churned").write().overwrite().save(model_path)


def score_users(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``churn_probability`` to the output of ``build_churn_examples``."""
    return classifier.score(
        PipelineModel.load(model_path), examples, "churn_probability"
    )


def _aggregate_activity_around_cutoff(events: DataFrame, cutoff: date) -> DataFrame:
    event_ts = col("created_at")
    event_date = utc_date("created_at")
    before_cutoff = event_ts < utc_time(cutoff)
    in_window = (event_ts >= utc_time(cutoff - PERIOD)) & (
        event_ts < utc_time(cutoff + PERIOD)
    )
    # Bit n represents the day that ended n days before the cutoff.
    day_bit = call_function("shiftleft", lit(1), datediff(lit(cutoff), event_date) - 1)
    activity_bitmap = bit_or(when(before_cutoff, day_bit))
    last_week_mask = 0b1111111
    return (
        events.filter(all_not_null("user_id") & in_window)
        .groupBy("user_id")
        .agg(
            bool_and(before_cutoff).alias("churned"),
            count_if(before_cutoff).alias("events"),
            count_if(before_cutoff & is_event("cart")).alias("carts"),
            count_distinct(when(before_cutoff, col("session_id"))).alias("sessions"),
            bit_count(activity_bitmap).alias("active_days"),
            bit_count(activity_bitmap.bitwiseAND(last_week_mask)).alias("recent_days"),
            F.min(event_ts).alias("first_seen"),
            F.max(when(before_cutoff, event_ts)).alias("last_seen"),
        )
        .filter(col("events") > 0)
    )
