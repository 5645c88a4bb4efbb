"""Exact percentiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, struct, when

from clickmill.operators.ordering import scan_large_groups, sum_before
from clickmill.operators.skew import lookup_join
from clickmill.workspace import materialize


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null ``count`` and ``mean``, plus one percentile column per fraction.

    Results match Spark's ``percentile``, but without collecting all of a group's distinct values
    in one task. A cumulative count gives each distinct value its range of positions in the sorted
    group, and the values at the target positions are linearly interpolated.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("_rows"))
    )
    cumulative = scan_large_groups(
        histogram, by, [value_col], _start=sum_before(col("_rows"))
    )
    # Wrap the keys in a struct to make the join null-safe.
    keyed = cumulative.withColumn("_group", struct(*by))
    group_sizes = materialize(
        keyed.groupBy("_group").agg(F.sum("_rows").alias("count"))
    )

    def value_at(position: Column) -> Column:
        start = col("_start")
        return F.max(
            when(position.between(start, start + col("_rows") - 1), col(value_col))
        )

    def interpolate_percentile(fraction: float) -> Column:
        position = (col("count") - 1) * fraction
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        lookup_join(keyed, group_sizes, ["_group"], "inner")
        .groupBy(*by, "count")
        .agg(
            (F.sum(col(value_col) * col("_rows")) / col("count")).alias("mean"),
            *(
                interpolate_percentile(fraction).alias(name)
                for name, fraction in fractions.items()
            ),
        )
    )
