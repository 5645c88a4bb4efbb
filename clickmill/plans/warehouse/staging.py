"""Staging models: source tables with standardized column names, usable keys and validated values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from clickmill.functions.conditions import (
    null_as_false,
    all_null,
    concat_matching_names,
    all_not_null,
)
from clickmill.functions.synthetic_ids import is_synthetic
from clickmill.functions.times import utc_date
from clickmill.functions.values import finite_or_null, is_cancelled
from clickmill.operators.dedupe import first_per_key, resolve_duplicate_keys
from clickmill.plans.quality.dimensions import fill_missing_text
from clickmill.plans.quality.orders import (
    build_out_of_order_stage_checks,
    build_skipped_stage_checks,
)
from clickmill.plans.quality.users import VALID_AGE_RANGE
from clickmill.schemas import EVENT_COLUMNS, GENDERS


def stg_events(cleaned_events: DataFrame) -> DataFrame:
    """Deduplicate cleaned events by id across all batches, dropping rows with a null id.

    The nightly job only deduplicates within a day and user. Among the remaining duplicates, prefer
    a row with a real (non-imputed) user id, then the earliest batch.
    """
    flagged_df = cleaned_events.withColumn(
        "imputed", null_as_false(is_synthetic("user_id"))
    )
    order_by = [all_null("user_id"), "imputed", "batch_date", *EVENT_COLUMNS]
    return resolve_duplicate_keys(
        flagged_df.filter(all_not_null("id")),
        ["id"],
        lambda df: first_per_key(df, ["id"], order_by),
    )


def stg_event_balance(cleaned_events: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Reconcile daily row counts: ``cleaned`` = ``without_id`` + ``repeated`` + ``staged``."""
    cleaned_counts = cleaned_events.groupBy("batch_date").agg(
        count("*").alias("cleaned"), count_if(all_null("id")).alias("without_id")
    )
    staged_counts = stg_events.groupBy("batch_date").agg(count("*").alias("staged"))
    daily_counts = cleaned_counts.join(staged_counts, "batch_date", "left").fillna(0)
    return daily_counts.withColumn("repeated", expr("cleaned - without_id - staged"))


def stg_users(store_users: DataFrame) -> DataFrame:
    """Stage users, dropping contact details and setting invalid ages and genders to null."""
    age, gender = col("age"), col("gender")
    return store_users.select(
        col("id").alias("user_id"),
        when(age.between(*VALID_AGE_RANGE), age).alias("age"),
        when(gender.isin(*GENDERS), gender).alias("gender"),
        "country",
        "state",
        "city",
        col("traffic_source").alias("signup_source"),
        utc_date("created_at").alias("signup_date"),
    )


def stg_products(store_products: DataFrame) -> DataFrame:
    """Stage products, filling missing text and setting non-finite amounts to null."""
    amount_cols = {name: finite_or_null(name) for name in ("cost", "retail_price")}
    products_df = fill_missing_text(store_products).withColumns(amount_cols)
    return products_df.withColumnRenamed("id", "product_id")


def stg_orders(store_orders: DataFrame) -> DataFrame:
    """Stage orders, adding the order date, a cancellation flag and lifecycle rule violations."""
    return store_orders.drop("gender").withColumns(
        {
            "order_date": utc_date("created_at"),
            "cancelled": is_cancelled(),
            "lifecycle_problems": concat_matching_names(
                build_skipped_stage_checks() | build_out_of_order_stage_checks()
            ),
        }
    )


def stg_order_items(store_order_items: DataFrame) -> DataFrame:
    """Stage order items, setting non-finite prices to null. An item is sold unless cancelled."""
    return store_order_items.withColumnRenamed("id", "item_id").withColumns(
        {
            "sale_price": finite_or_null("sale_price"),
            "sold": ~is_cancelled(),
            "returned": ~is_cancelled() & all_not_null("returned_at"),
        }
    )
