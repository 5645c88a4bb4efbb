"""Deterministic deduplication."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from clickmill.operators.key_filter import KeyFilter
from clickmill.operators.skew import (
    PIECES_PER_PARTITION,
    KeyDistribution,
    get_shuffle_partitions,
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order``. Null keys compare equal.

    Spark plans this filter as a window group limit that also runs before the shuffle, so each
    task emits one row per key regardless of how many duplicates it holds.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the smallest row per key, comparing the non-key columns in order with nulls first.

    Unlike ``dropDuplicates``, the result doesn't depend on partitioning or on task retries.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return first_per_key(df, keys, value_cols) if value_cols else df.distinct()


def resolve_duplicate_keys(
    df: DataFrame, keys: Sequence[str], resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``resolve`` only to rows whose key may be duplicated.

    ``resolve`` must process each key independently and leave rows with a unique key unchanged.
    Rows that bypass it skip its shuffle and keep their order. ``df`` is read once for its keys
    and twice in full, so it should be a table scan.
    """
    candidate_df, unique_df = KeyFilter.of_repeated(df, keys).split(df)
    return resolve(candidate_df).unionByName(unique_df)


def dedupe_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    group_sizes: Mapping[object, int],
    distribution: KeyDistribution,
) -> DataFrame:
    """Apply ``dedupe_by_key`` within each group, shuffling so that each task holds few groups.

    Each group is hash-bucketed by key, with a bucket count proportional to its row count in
    ``group_sizes``. Spark does no map-side deduplication before this shuffle, so the hot keys in
    ``distribution`` are deduplicated first.
    """
    if not group_sizes:
        return df
    if distribution.pieces:
        deduped_hot_df = dedupe_by_key(
            df.filter(distribution.is_hot()), [*keys, group_col]
        )
        df = df.filter(~distribution.is_hot()).union(deduped_hot_df)
    rows_per_bucket = sum(group_sizes.values()) / (
        PIECES_PER_PARTITION * get_shuffle_partitions(df)
    )
    bucket_counts = [ceil(size / rows_per_bucket) for size in group_sizes.values()]
    num_buckets = map_from_arrays(lit(list(group_sizes)), lit(bucket_counts))[
        col(group_col)
    ]
    bucketed_df = df.withColumn(
        "_piece", pmod(xxhash64(*keys), num_buckets)
    ).repartition(group_col, "_piece")
    return dedupe_by_key(bucketed_df, [group_col, "_piece", *keys]).drop("_piece")
