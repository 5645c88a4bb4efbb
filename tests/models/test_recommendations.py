"""Tests for recommendations on synthetic views and against a popularity baseline on held-out views."""

from pyspark.sql.functions import col, lit

from clickmill.functions.values import viewed_product_id
from clickmill.models.queries import product_recommendations
from clickmill.models.recommendations import recommend
from clickmill.sources.tables import read_tables
from tests.builders import make_event, make_df, values


def test_ranks_category_affinity_above_popularity_and_excludes_viewed_products(spark):
    catalogue = [(n, "hats" if n < 9 else None) for n in range(11)]
    views = (
        [("fan", n) for n in range(8)]
        + [("all", n) for n in range(11)]
        + [("lost", 99)]
    )
    views.append(("other", 9))
    events = [
        make_event(1, user, "s", event_type="product", uri=f"/product/{n}")
        for user, n in views
    ]
    result = recommend(
        make_df(spark, events * 2),
        make_df(spark, catalogue, "id long, category string"),
    )
    assert values(result.filter("user_id != 'other'"), *result.columns) == [
        ("fan", 1, 8),
        ("fan", 2, 9),
        ("fan", 3, 10),
    ]
    assert values(result.filter("user_id = 'other'"), "position") == list(range(1, 11))


def test_holdout_hit_rate_exceeds_popularity_baseline(spark, large_tables):
    events, products = read_tables(spark, large_tables, "web_events", "store_products")
    is_history = col("batch_date") < "2024-02-19"
    holdout = events.filter(~is_history).select(
        "user_id", viewed_product_id().alias("product_id")
    )
    predictions = product_recommendations(spark, large_tables)
    baseline = recommend(
        events.filter(is_history), products.withColumn("category", lit("any"))
    )
    hits = [
        df.join(holdout, holdout.columns, "left_semi").count()
        for df in (predictions, baseline)
    ]
    assert predictions.count() == baseline.count() and hits[0] >= 1.2 * hits[1] > 0
