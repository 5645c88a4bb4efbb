"""Data quality checks for orders: lifecycle, allowed values and item reconciliation."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, try_divide, when

from clickmill.functions.conditions import (
    explode_matching_names,
    all_null,
    all_not_null,
)
from clickmill.functions.values import total
from clickmill.operators.frames import explode_records
from clickmill.schemas import GENDERS, ORDER_STAGES, ORDER_STATUSES

MAX_ITEMS_PER_ORDER = 1000


def build_order_value_rules() -> dict[str, Column]:
    """Build the default order validation rules, keyed by column name."""
    return {
        "status": col("status").isin(*ORDER_STATUSES),
        "gender": col("gender").isin(*GENDERS),
        "num_of_item": col("num_of_item").between(1, MAX_ITEMS_PER_ORDER),
    }


def build_skipped_stage_checks(
    stages: Sequence[str] = ORDER_STAGES,
) -> dict[str, Column]:
    """Build named predicates that detect skipped stages. The first stage is assumed reached."""
    return {
        f"{later}_not_{earlier}": all_not_null(f"{later}_at")
        & all_null(f"{earlier}_at")
        for earlier, later in pairwise(stages[1:])
    }


def build_out_of_order_stage_checks(
    stages: Sequence[str] = ORDER_STAGES,
) -> dict[str, Column]:
    """Build named predicates that detect a stage timestamped strictly before the previous stage."""
    return {
        f"{later}_before_{earlier}": col(f"{later}_at") < col(f"{earlier}_at")
        for earlier, later in pairwise(stages)
    }


def find_lifecycle_violations(
    orders: DataFrame, stages: Sequence[str] = ORDER_STAGES
) -> DataFrame:
    """Return one row per order and violated lifecycle ``rule``."""
    violated_rule = explode_matching_names(
        build_skipped_stage_checks(stages) | build_out_of_order_stage_checks(stages)
    )
    return orders.select("order_id", violated_rule.alias("rule"), "status")


def compute_lifecycle_funnel(
    orders: DataFrame, stages: Sequence[str] = ORDER_STAGES
) -> DataFrame:
    """Count the orders that reached each stage, with the conversion rate from the previous stage.

    A stage is reached if its timestamp is non-null. Orders can skip stages, so a rate may exceed 1.
    """
    stage_counts = [count(f"{stage}_at") for stage in stages]
    rates = [
        lit(None).cast("double"),
        *(try_divide(curr, prev) for prev, curr in pairwise(stage_counts)),
    ]
    return orders.select(
        explode_records(
            {
                "stage": stage,
                "position": i + 1,
                "reached": stage_counts[i],
                "rate": rates[i],
            }
            for i, stage in enumerate(stages)
        )
    )


def reconcile_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile orders with their items, returning missing records and count or buyer mismatches.

    ``problem`` is the first match among no_order, no_items, count_differs and user_differs.

    Orders and items are unioned rather than joined, then aggregated by order and user and again by
    order, so skewed orders with many items or buyers are partially aggregated before each shuffle.
    """
    combined = orders.select(
        "order_id", "user_id", "num_of_item", lit(True).alias("is_order")
    )
    combined = combined.unionByName(
        items.select("order_id", "user_id", lit(False).alias("is_order")),
        allowMissingColumns=True,
    )
    per_order_user = (
        combined.filter(all_not_null("order_id"))
        .groupBy("order_id", "user_id")
        .agg(
            bool_or("is_order").alias("is_buyer"),
            F.max("num_of_item").alias("declared"),
            count_if(~col("is_order")).alias("items"),
        )
    )
    has_buyer_id = bool_or(col("is_buyer") & all_not_null("user_id"))
    other_user_items = total(
        when(~col("is_buyer") & all_not_null("user_id"), col("items"))
    )
    per_order = per_order_user.groupBy("order_id").agg(
        bool_or("is_buyer").alias("has_order"),
        F.max("declared").alias("declared_items"),
        F.sum("items").alias("found_items"),
        when(has_buyer_id, other_user_items).otherwise(0).alias("other_user_items"),
    )
    problem = (
        when(~col("has_order"), "no_order")
        .when(col("found_items") == 0, "no_items")
        .when(~col("declared_items").eqNullSafe(col("found_items")), "count_differs")
        .when(col("other_user_items") > 0, "user_differs")
    )
    return per_order.select(
        "order_id",
        problem.alias("problem"),
        "declared_items",
        "found_items",
        "other_user_items",
    ).filter(all_not_null("problem"))
