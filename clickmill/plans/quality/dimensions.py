"""Audit the store's dimension tables and fill missing values in the product catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from clickmill.functions.conditions import all_null, all_not_null
from clickmill.functions.values import total
from clickmill.operators.frames import explode_records, union_labelled
from clickmill.operators.profiling import compute_table_metrics
from clickmill.plans.quality.orders import build_skipped_stage_checks
from clickmill.schemas import FALLBACK_BRAND


def filter_missing_brand(products: DataFrame) -> DataFrame:
    """Return products with a null brand. Blank strings do not count as missing."""
    return products.filter(all_null("brand"))


def fill_missing_text(
    products: DataFrame,
    value: str = FALLBACK_BRAND,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace nulls with ``value`` in string columns, optionally limited to ``columns``."""
    return products.na.fill(value, columns)


def audit_report(users: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Report row and null counts, skipped order stages, and product null counts after filling."""
    skipped_stage_metrics = explode_records(
        {
            "metric": rule,
            "column_name": lit(None).cast("string"),
            "value": count_if(is_violation),
        }
        for rule, is_violation in build_skipped_stage_checks().items()
    )
    raw_metrics = {
        "users": compute_table_metrics(users),
        "orders": compute_table_metrics(orders).unionByName(
            orders.select(skipped_stage_metrics)
        ),
        "products": compute_table_metrics(products),
    }
    filled_metrics = compute_table_metrics(fill_missing_text(products)).filter(
        col("metric") == "null_count"
    )
    metrics_by_stage = {
        "raw": union_labelled("table_name", raw_metrics),
        "filled": union_labelled("table_name", {"products": filled_metrics}),
    }
    report = union_labelled("stage", metrics_by_stage)
    return report.select("table_name", "stage", "metric", "column_name", "value")


def count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, primary_key: str
) -> DataFrame:
    """Return one row counting child rows whose ``foreign_key`` is null or has no matching parent.

    ``primary_key`` is cast to the foreign key's type, so a string foreign key must match its
    string representation exactly.
    """
    child_counts = child_df.groupBy(col(foreign_key).alias("link")).agg(
        count("*").alias("rows")
    )
    parent_keys = parent_df.select(
        col(primary_key).cast(child_df.schema[foreign_key].dataType).alias("parent")
    )
    is_orphan = all_not_null("link") & all_null("parent")
    return child_counts.join(parent_keys, col("link") == col("parent"), "left").agg(
        total("rows").alias("child_rows"),
        total(when(all_null("link"), col("rows"))).alias("null_rows"),
        total(when(is_orphan, col("rows"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
