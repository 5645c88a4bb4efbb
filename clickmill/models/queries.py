"""Entry points that build feature tables and run models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.models import churn, matching, purchase, recommendations, segments
from clickmill.plans.cleaning.clean import clean_batches
from clickmill.plans.period import RUN_DATE
from clickmill.sources.tables import read_table, read_tables, save_table
from clickmill.workspace import new_scratch_path, scratch_scope

# The latest cutoff whose outcomes are all known at the end of the reporting period.
SCORING_CUTOFF = RUN_DATE - churn.PERIOD


def churn_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    output_root: str | None = None,
) -> DataFrame:
    """Clean the daily batches and save one row of activity features per real or synthetic user."""
    output_path = f"{output_root or new_scratch_path(spark, 'churn')}/churn_features"
    with scratch_scope(spark):
        cleaned_events = clean_batches(read_table(spark, data_dir, "web_events")).events
        return save_table(
            churn.build_activity_features(cleaned_events, as_of), output_path
        )


def churn_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SCORING_CUTOFF,
    output_root: str | None = None,
) -> DataFrame:
    """Train and save a churn model one period before ``cutoff``, then score users at ``cutoff``."""
    model_path = f"{output_root or new_scratch_path(spark, 'churn')}/churn_model"
    tables = read_tables(spark, data_dir, "web_events", "store_users", "store_orders")
    churn.train_model(
        churn.build_churn_examples(*tables, cutoff - churn.PERIOD), model_path
    )
    return churn.score_users(churn.build_churn_examples(*tables, cutoff), model_path)


def session_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = SCORING_CUTOFF
) -> DataFrame:
    """Predict purchase probability from the first events of each session from ``cutoff`` onward."""
    return purchase.predict_purchases(read_table(spark, data_dir, "web_events"), cutoff)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute each buyer's recency, order count and spend, and assign one of five segments."""
    items = read_table(spark, data_dir, "store_order_items")
    return segments.segment_buyers(segments.compute_rfm_metrics(items, as_of))


def match_anonymous_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely registered user and match probability for each anonymous session."""
    return matching.match_sessions(
        *read_tables(spark, data_dir, "web_events", "store_users")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 2, 19)
) -> DataFrame:
    """Recommend ten unseen products per known user, based on views in batches before ``as_of``."""
    events, products = read_tables(spark, data_dir, "web_events", "store_products")
    return recommendations.recommend(events.filter(col("batch_date") < as_of), products)
