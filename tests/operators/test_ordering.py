"""Tests that distributed ranks and running aggregates match standard window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    percentile,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from clickmill.operators import ordering
from clickmill.operators.ordering import max_before, min_before, sum_before
from clickmill.operators.quantiles import exact_percentiles
from tests.builders import make_df, get_physical_plan, values
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Return two large groups (one null) and many small ones, with unique keys (one null)."""
    rng = Random(3)
    data = [
        (
            rng.choice(["hot", None, f"small{rng.randrange(100)}"]),
            key or None,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for key in rng.sample(range(3000), 3000)
    ]
    return make_df(spark, data, "group string, key int, value long")


def group_window():
    return Window.partitionBy("group").orderBy("key")


def max_partition_size(df, column: str) -> int:
    partition_sizes = df.groupBy(spark_partition_id()).agg(count_if(col(column) >= 0))
    return max(size for _, size in partition_sizes.collect())


def test_row_numbers(rows):
    numbered = ordering.with_row_number(rows, ["group"], ["key"], "n")
    assert_same_rows(
        numbered, rows.withColumn("n", row_number().over(group_window()).cast("long"))
    )


def test_row_numbering_splits_large_group_across_partitions(spark):
    single_group = spark.range(8000).withColumn("group", lit(1))
    numbered = ordering.with_row_number(single_group, ["group"], ["id"], "n")
    assert numbered.filter("n != id + 1").isEmpty()
    assert max_partition_size(numbered, "n") < 8000 / 4


@pytest.mark.parametrize("scan", [ordering.scan_groups, ordering.scan_large_groups])
def test_running_aggregates(rows, scan):
    value = col("value")
    preceding_window = group_window().rowsBetween(Window.unboundedPreceding, -1)
    aggregates = {
        "sum": sum_before(value),
        "min": min_before(value),
        "max": max_before(value),
    }
    expected_columns = {
        "sum": zeroifnull(F.sum(value).over(preceding_window)),
        "min": F.min(value).over(preceding_window),
        "max": F.max(value).over(preceding_window),
    }
    assert_same_rows(
        scan(rows, ["group"], ["key"], **aggregates), rows.withColumns(expected_columns)
    )


@pytest.mark.parametrize("merging", ["true", "false"])
def test_running_count_of_identical_rows_spans_partitions(spark, configure, merging):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": merging})
    duplicates = spark.range(8000, numPartitions=32).select(
        lit(1).alias("g"), lit(1).alias("k")
    )
    result = ordering.scan_groups(duplicates, ["g"], ["k"], n=sum_before(lit(1)))
    assert values(result, "n") == list(range(8000))
    assert max_partition_size(result, "n") <= 2 * 8000 / min(
        spark.sparkContext.defaultParallelism, 16
    )


@pytest.mark.parametrize("spread", [1, 1000, -700_000])
def test_lead_within_and_across_buckets(rows, spread):
    df = rows.dropna(subset="key").withColumn("key", col("key") * spread)
    expected = df.withColumn("next", lead("value").over(group_window()))
    assert_same_rows(ordering.with_lead(df, "group", "key", "value", "next"), expected)


def test_top_n_rows_avoids_full_sort(rows):
    top_rows = ordering.top_n_rows(rows, 2, [desc("key")])
    assert values(top_rows, "position", "key") == [(1, 2999), (2, 2998)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_rows)


def test_exact_percentiles(rows):
    fractions = {"lowest": 0.0, "median": 0.5, "p95": 0.95, "highest": 1.0}
    expected = (
        rows.dropna(subset="value")
        .groupBy("group")
        .agg(
            count("*").alias("count"),
            avg("value").alias("mean"),
            *(
                percentile("value", fraction).alias(name)
                for name, fraction in fractions.items()
            ),
        )
    )
    assert_same_rows(exact_percentiles(rows, ["group"], "value", fractions), expected)
