"""Tests that lookup joins match standard joins while keeping partitions balanced."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickmill.operators.skew import KeyDistribution, lookup_join
from clickmill.workspace import materialize
from tests.builders import get_physical_plan
from tests.comparison import assert_same_rows

ROW_COUNT = 24_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third share one hot key and another third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 10).when(bucket == 1, col("id"))
    return spark.range(ROW_COUNT, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, ROW_COUNT, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def max_partition_fraction(df) -> float:
    partition_sizes = df.groupBy(spark_partition_id()).count().collect()
    return max(row["count"] for row in partition_sizes) / ROW_COUNT


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(as_on_a_cluster, rows, lookup, how):
    assert_same_rows(
        lookup_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    as_on_a_cluster, rows, lookup
):
    assert max_partition_fraction(rows.join(lookup, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(rows, lookup, ["key"])) < 1 / 4


def test_uniform_keys_are_not_salted(as_on_a_cluster, lookup):
    assert KeyDistribution(lookup, ["key"]).pieces == {}
    assert "_salt" not in get_physical_plan(
        lookup_join(lookup.drop("value"), lookup, ["key"])
    )


def test_key_distribution_accepts_preaggregated_counts(rows):
    counts = rows.groupBy("key").count()
    assert (
        KeyDistribution(counts, ["key"], "count").pieces
        == KeyDistribution(rows, ["key"]).pieces
    )
    assert (
        KeyDistribution(counts.withColumn("count", lit(0)), ["key"], "count").pieces
        == {}
    )


def test_lookup_is_broadcast_only_within_threshold(configure, rows, lookup):
    materialized = materialize(lookup)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(rows, materialized, ["key"])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "Broadcast" not in get_physical_plan(
        lookup_join(rows, materialized, ["key"])
    )


def test_rejects_joins_incompatible_with_salting(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, lookup, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        lookup_join(rows, lookup.withColumn("key", col("key").cast("int")), ["key"])
