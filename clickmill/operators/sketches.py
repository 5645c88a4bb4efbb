"""Sketches and other summaries whose size is bounded regardless of data volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers take at most 16 KB and give a standard error of about 0.8%.
SKETCH_BITS = 14

# A KLL sketch of this size takes about 100 KB and has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# Number of groups in the first merge stage, so that no single task has to merge every sketch.
MERGE_GROUPS = 256

# Use far more buckets than possible heavy hitters, so that few other values collide with one.
BUCKETS_PER_HEAVY_HITTER = 16


def fingerprint(value: Column) -> Column:
    """Hash non-null values to 64 bits, since sketches support few types and skip empty strings."""
    return when(value.isNotNull(), xxhash64(value))


def distinct_sketch(fingerprints: Column | str) -> Column:
    """Aggregate the non-null fingerprints into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(fingerprints, SKETCH_BITS)


def merge_group_key() -> Column:
    """Return the grouping key for the first stage of a two-stage merge of per-task sketches."""
    return spark_partition_id() % MERGE_GROUPS


def find_heavy_hitters(df: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Find the non-null values that occur in at least ``1 / one_in`` of rows, with exact counts.

    To avoid shuffling every distinct value, the first pass counts a fixed number of hash buckets.
    A frequent value always falls in a frequent bucket, so the second pass counts only the values
    in those buckets. Each column has at most ``one_in`` frequent buckets.

    Returns ``column_name``, ``value``, ``row_count`` and ``total_rows``.
    """
    buckets = [
        pmod(xxhash64(name), lit(one_in * BUCKETS_PER_HEAVY_HITTER)) for name in columns
    ]
    total_rows = df.count()
    is_frequent = col("count") * one_in >= total_rows
    bucket_counts = df.select(posexplode(array(*buckets))).groupBy("pos", "col").count()
    frequent_buckets = bucket_counts.filter(is_frequent).collect()

    def candidate_or_null(position: int, name: str) -> Column:
        bucket_ids = [
            bucket.col for bucket in frequent_buckets if bucket.pos == position
        ]
        return when(buckets[position].isin(bucket_ids), col(name)).alias(name)

    return (
        df.select(
            *(
                candidate_or_null(position, name)
                for position, name in enumerate(columns)
            )
        )
        .unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "row_count")
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )
