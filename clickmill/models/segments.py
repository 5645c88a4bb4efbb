"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from clickmill.functions.conditions import all_not_null
from clickmill.functions.times import utc_date, utc_time
from clickmill.functions.values import finite_or_null
from clickmill.parallel import run_in_parallel
from clickmill.workspace import materialize

RFM_COLUMNS = ("recency_days", "orders", "spend")


def compute_rfm_metrics(items: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, order count and spend per buyer from items with a finite, positive price."""
    price = finite_or_null("sale_price")
    return (
        items.filter(
            all_not_null("user_id")
            & (col("created_at") < utc_time(as_of))
            & (price > 0)
        )
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), utc_date(F.max("created_at"))).alias("recency_days"),
            count_distinct("order_id").alias("orders"),
            F.sum(price).alias("spend"),
        )
    )


def segment_buyers(
    rfm_metrics: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add a 0-based ``segment`` using k-means on the standardised, log-transformed RFM metrics.

    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is used.
    """
    buyers = materialize(rfm_metrics)
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    features_df = buyers.withColumn(
        "point", array_to_vector(_standardise_log_metrics(buyers))
    )
    params = {"k": num_segments, "featuresCol": "point", "predictionCol": "segment"}
    fit_tasks = (
        partial(KMeans(seed=seed, maxIter=50, tol=0.005, **params).fit, features_df)
        for seed in range(num_runs)
    )
    best_model = min(
        run_in_parallel(buyers.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("point")


def _standardise_log_metrics(buyers: DataFrame) -> Column:
    log_metrics = [log1p(name) for name in RFM_COLUMNS]
    stats = buyers.agg(*(struct(avg(x), stddev_pop(x)) for x in log_metrics)).first()
    return array(
        *(
            (value - mean) / stddev if stddev else lit(0.0)
            for value, (mean, stddev) in zip(log_metrics, stats)
        )
    )
