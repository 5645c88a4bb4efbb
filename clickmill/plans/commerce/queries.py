"""Sales and fulfilment reports that read from a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans.commerce import attribution, baskets, fulfilment, sales
from clickmill.plans.period import FIRST_ORDER_DAY, LAST_DAY
from clickmill.sources.tables import read_table, read_tables


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, sales, returns and revenue for each product."""
    tables = read_tables(
        spark, data_dir, "web_events", "store_products", "store_order_items"
    )
    return sales.compute_product_performance(*tables)


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, cost and returns by month, buyer country and product category."""
    tables = read_tables(
        spark, data_dir, "store_order_items", "store_products", "store_users"
    )
    return sales.aggregate_monthly_sales(*tables)


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last session and traffic source in the preceding week."""
    return attribution.attribute_last_touch(
        *read_tables(spark, data_dir, "store_orders", "web_events")
    )


def order_backlog_by_day(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_ORDER_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Count the orders awaiting shipment or in transit at the end of each day."""
    return fulfilment.compute_daily_backlog(
        read_table(spark, data_dir, "store_orders"), start_date, end_date
    )


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping, delivery and return durations for each warehouse."""
    tables = read_tables(spark, data_dir, "store_order_items", "store_products")
    return fulfilment.summarize_leg_durations(*tables)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandoned carts, the last viewed product, and whether it was ordered within a week."""
    tables = read_tables(
        spark, data_dir, "web_events", "store_products", "store_order_items"
    )
    return baskets.find_abandoned_carts(*tables)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs that are repeatedly ordered together, with confidence and lift."""
    return baskets.compute_product_associations(
        read_table(spark, data_dir, "store_order_items")
    )
