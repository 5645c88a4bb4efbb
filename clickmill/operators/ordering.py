"""Skew-safe row numbers, running aggregates and lead values over ordered groups.

A window function sends each group to one task. These operators split large groups into
consecutive slices, run the window within each slice, and propagate one partial aggregate per slice
to the following slices. The results are identical to those of a plain window function.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from clickmill.operators.frames import null_safe_join
from clickmill.operators.skew import KeyDistribution
from clickmill.workspace import materialize

# Minimum slice size for hot groups, applied once there is a slice for every core.
MIN_ROWS_PER_SLICE = 250_000

_SLICE = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, initial: Column) -> Column:
        """Aggregate the preceding rows in ``window`` and combine the result with ``initial``."""
        preceding_agg = self.aggregate(self.value).over(
            window.rowsBetween(*_PRECEDING_ROWS)
        )
        return self.combine(initial, preceding_agg)


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum of preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def min_before(value: Column) -> RunningAggregate:
    """Return the running minimum of preceding non-null values, or null if there are none."""
    return RunningAggregate(value, F.min, least)


def max_before(value: Column) -> RunningAggregate:
    """Return the running maximum of preceding non-null values, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. Intended for a few large groups.

    Computes ``row_number`` with a single range shuffle, sorting by ``order`` ascending, nulls first.
    """
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    sliced_df = _materialize_slices(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    # Groups are contiguous, so there are fewer offsets to broadcast than groups plus slices.
    offsets = broadcast(compute_slice_offsets(sliced_df, by, _SLICE, output_col))
    joined_df = null_safe_join(sliced_df, offsets, [*by, _SLICE], "inner")
    return joined_df.select(
        *rows.columns, (col(output_col) + col("_offset")).alias(output_col)
    )


def compute_slice_offsets(
    rows: DataFrame, by: Sequence[str], slice_col: str, index_col: str
) -> DataFrame:
    """Compute the ``_offset`` per group and slice that makes ``index_col`` 1-based in its group.

    ``index_col`` must be consecutive within each slice, but may start at any value.
    """
    running_count = F.sum(count("*")).over(Window.partitionBy(*by).orderBy(slice_col))
    return rows.groupBy(*by, slice_col).agg(
        (running_count - F.max(index_col)).alias("_offset")
    )


def scan_large_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each group's preceding rows. Intended for a few large groups.

    Rows are sorted by ``order`` ascending, nulls first. The ordering must have few ties.
    """
    return _scan_slices(
        _materialize_slices(rows.repartitionByRange(*by, *order)), by, order, columns
    )


def scan_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Like ``scan_large_groups``, but for mostly small groups: only hot groups are sliced.

    Any number of ties is allowed. The order of tied rows is unspecified.
    """
    distribution = KeyDistribution(rows, by)
    group_window = Window.partitionBy(*by).orderBy(*order)
    cold_df = rows.filter(~distribution.is_hot()).withColumns(
        {name: agg.over(group_window, lit(None)) for name, agg in columns.items()}
    )
    if not distribution.pieces:
        return cold_df

    # Adding the source partition ID to the range key lets long runs of equal rows be split. They
    # compress so well that Spark would coalesce their slices again, so the partition count is
    # set explicitly from the row count.
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        sum(distribution.pieces.values()),
        max(num_cores, distribution.hot_rows // MIN_ROWS_PER_SLICE),
    )
    hot_df = rows.filter(distribution.is_hot()).withColumn(_SLICE, spark_partition_id())
    sliced_df = _materialize_slices(
        hot_df.repartitionByRange(num_partitions, *by, *order, _SLICE)
    )
    return cold_df.unionByName(
        _scan_slices(sliced_df, by, order, columns, num_partitions)
    )


def _materialize_slices(partitioned_df: DataFrame) -> DataFrame:
    """Materialize each row's slice ID, since Spark resamples range boundaries on every run."""
    return materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))


def _scan_slices(
    sliced_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    num_partitions: int | None = None,
) -> DataFrame:
    partial_aggs = sliced_df.groupBy(*by, _SLICE).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    preceding_slices = group_window.rowsBetween(*_PRECEDING_ROWS)
    # Only a slice's first group can start in an earlier slice, so at most one row per slice remains.
    prefix_aggs = (
        partial_aggs.select(
            *by,
            _SLICE,
            lag(_SLICE).over(group_window).isNotNull().alias("_continued"),
            *(
                agg.aggregate(col(name)).over(preceding_slices).alias(name)
                for name, agg in columns.items()
            ),
        )
        .filter("_continued")
        .drop("_continued")
    )
    partitioned_df = (
        sliced_df.repartitionById(num_partitions, _SLICE)
        if num_partitions
        else sliced_df
    )
    slice_window = Window.partitionBy(*by, _SLICE).orderBy(*order)
    return (
        null_safe_join(partitioned_df, broadcast(prefix_aggs), [*by, _SLICE], "left")
        .withColumns({n: agg.over(slice_window, col(n)) for n, agg in columns.items()})
        .drop(_SLICE)
    )


def with_lead(
    rows: DataFrame, by: str, sequence_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the next row's ``value_col`` as ``output_col``, ordering each group by ``sequence_col``.

    ``sequence_col`` must be a 32-bit integer, unique within its group. Its upper 16 bits are the
    slice ID, so a slice has at most 65,536 rows and a group at most 65,536 slices. The last row of
    a slice gets its lead value from a second window over just the first and last row of each
    slice. Both windows reuse one shuffle, so ``rows`` is computed once.
    """
    rows = rows.withColumn(_SLICE, shiftright(sequence_col, 16))
    group_window = Window.partitionBy(by).orderBy(sequence_col)
    slice_window = Window.partitionBy(by, _SLICE).orderBy(sequence_col)
    flagged_df = rows.withColumns(
        {
            output_col: lead(value_col).over(slice_window),
            "_first": lag(sequence_col).over(slice_window).isNull(),
            "_last": lead(sequence_col).over(slice_window).isNull(),
        }
    )
    last_rows = (
        flagged_df.filter(col("_first") | col("_last"))
        .withColumn(output_col, lead(value_col).over(group_window))
        .filter("_last")
    )
    return (
        flagged_df.filter(~col("_last"))
        .unionByName(last_rows)
        .drop(_SLICE, "_first", "_last")
    )


def top_n_rows(rows: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1. Each task emits at most ``n``."""
    position = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(position.alias("position"), "*")
