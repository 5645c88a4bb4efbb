"""Sales by product and month. Sales exclude cancelled items; revenue also excludes returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_distinct, lit, trunc, when

from clickmill.functions.conditions import all_null, all_not_null
from clickmill.functions.times import utc_date
from clickmill.functions.values import (
    PRODUCT_PAGE_PREFIX,
    finite_or_null,
    is_cancelled,
    is_event,
    strip_query_string,
    total,
)
from clickmill.operators.skew import KeyDistribution
from clickmill.plans.quality.dimensions import fill_missing_text


def sum_excluding_returns(amount_col: str) -> Column:
    """Sum the finite values of ``amount_col``, excluding returned items."""
    return total(when(all_null("returned_at"), finite_or_null(amount_col)))


def compute_product_performance(
    events: DataFrame, products: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute views, sales, returns and revenue for every product.

    Views and sales are aggregated per product before joining to the catalogue, so best-sellers
    do not skew the join.
    """
    views = (
        events.filter(is_event("product") & col("uri").startswith(PRODUCT_PAGE_PREFIX))
        .groupBy(strip_query_string("uri").alias("page"))
        .agg(
            count_distinct("id").alias("views"),
            count_distinct("session_id").alias("viewing_sessions"),
        )
    )
    sales = (
        items.filter(~is_cancelled())
        .groupBy("product_id")
        .agg(
            count("*").alias("items_sold"),
            count("returned_at").alias("items_returned"),
            sum_excluding_returns("sale_price").alias("revenue"),
        )
    )
    catalogue = fill_missing_text(products).select(
        col("id").alias("product_id"),
        "brand",
        concat(lit(PRODUCT_PAGE_PREFIX), col("id").cast("string")).alias("page"),
    )
    product_views = catalogue.join(views, "page", "left").drop("page")
    return product_views.join(sales, "product_id", "left").fillna(0)


def aggregate_monthly_sales(
    items: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate items, buyers, returns, revenue and cost by month, buyer country and category.

    Items with an unknown buyer or product are grouped under a null country or category.
    """
    sold_items = items.filter(all_not_null("created_at") & ~is_cancelled())
    product_dist = KeyDistribution(sold_items, ["product_id"])
    user_dist = KeyDistribution(sold_items, ["user_id"])
    catalogue = products.select(col("id").alias("product_id"), "category", "cost")
    user_countries = users.select(col("id").alias("user_id"), "country")
    return (
        user_dist.join(product_dist.join(sold_items, catalogue), user_countries)
        .groupBy(
            trunc(utc_date("created_at"), "month").alias("month"), "country", "category"
        )
        .agg(
            count("*").alias("items"),
            count_distinct("user_id").alias("buyers"),
            count("returned_at").alias("items_returned"),
            sum_excluding_returns("sale_price").alias("revenue"),
            sum_excluding_returns("cost").alias("cost"),
        )
    )
