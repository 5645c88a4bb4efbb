"""Recommend unseen products based on each user's category affinity.

The probability that a user views a product is modelled as their affinity for its category times
the product's share of that category's viewers. Affinity is the user's category distribution
smoothed towards the global one, so users with little history fall back to popular products.

Within a category the ranking is the same for all users. Candidates can therefore be limited to the
top products of each category a user has viewed and of the whole catalogue, so the cost scales with
the size of the history rather than with users times products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)

from clickmill.functions.conditions import all_not_null
from clickmill.functions.values import viewed_product_id
from clickmill.operators.ordering import with_row_number
from clickmill.operators.skew import lookup_join
from clickmill.workspace import materialize

# Weight of the global popularity prior, as an equivalent number of products viewed by the user.
POPULARITY_PRIOR_VIEWS = 8.0

_WHOLE_CATALOGUE = ""


def recommend(history: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend ``top_n`` unseen products to each user who viewed a catalogue product.

    ``position`` is the 1-based rank of each recommendation.
    """
    category_key = to_json(struct("category")).alias("shelf")
    catalogue = products.select(col("id").alias("product_id"), category_key)
    views = history.select("user_id", viewed_product_id().alias("product_id"))
    distinct_views = materialize(views.filter(all_not_null(*views.columns)).distinct())
    catalogue_views = materialize(
        lookup_join(distinct_views, catalogue, ["product_id"], "inner")
    )

    # Count each product and view under both its category key and the catalogue-wide key.
    rollup_keys = explode(array("shelf", lit(_WHOLE_CATALOGUE)))
    viewer_counts = catalogue_views.groupBy("product_id").agg(
        count("*").alias("viewers")
    )
    product_stats = materialize(
        catalogue.join(viewer_counts, "product_id", "left")
        .withColumn("unpopularity", -zeroifnull("viewers") - 0.5)
        .withColumn("shelf", rollup_keys)
    )
    totals = materialize(
        product_stats.groupBy("shelf").agg(F.sum("unpopularity").alias("total"))
    )
    grand_total = totals.agg(F.min("total")).scalar()
    ranked = with_row_number(
        product_stats, ["shelf"], ["unpopularity", "product_id"], "rank"
    )
    shares = materialize(
        lookup_join(ranked, totals, ["shelf"])
        .withColumn("of_shelf", col("unpopularity") / col("total"))
        .withColumn("of_all", col("unpopularity") / grand_total)
        .select("shelf", "rank", "product_id", "of_shelf", "of_all")
    )

    affinities = materialize(
        catalogue_views.withColumn("shelf", rollup_keys)
        .groupBy("user_id", "shelf")
        .count()
    )
    candidate_ranks = sequence(lit(1).cast("long"), col("count") + top_n)
    candidates = affinities.withColumn("rank", explode(candidate_ranks))
    category_views = when(col("shelf") != _WHOLE_CATALOGUE, col("count")).otherwise(0)
    score = category_views * col("of_shelf") + POPULARITY_PRIOR_VIEWS * col("of_all")
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        lookup_join(candidates, shares, ["shelf", "rank"], "inner")
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(catalogue_views, ["user_id", "product_id"], "left_anti")
        .select(
            "user_id", row_number().over(rank_window).alias("position"), "product_id"
        )
        .filter(col("position") <= top_n)
    )
