"""Single-pass table profiling: row counts, null counts and approximate distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    struct,
    transform,
)

from clickmill.functions.values import quoted, total
from clickmill.operators.frames import explode_records, create_single_row_df
from clickmill.operators.sketches import distinct_sketch, fingerprint, merge_group_key


def count_nulls(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``row_count`` and ``nulls``, a map from column name to null count."""
    columns = [name for name in rows.columns if name not in by]
    counts = array(*(count_if(quoted(name).isNull()) for name in columns))
    null_counts = map_from_arrays(lit(columns), counts)
    return rows.groupBy(*by).agg(
        count("*").alias("row_count"), null_counts.alias("nulls")
    )


def null_profile(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``column_name``, ``null_count`` and ``row_count`` for every column.

    Columns with no nulls are included. NaN and empty strings do not count as null.
    """
    per_column = explode("nulls").alias("column_name", "null_count")
    return count_nulls(rows, by).select(*by, per_column, "row_count")


def unpivot_metrics(counts: DataFrame) -> DataFrame:
    """Unpivot the output of ``count_nulls`` into rows of ``metric``, ``column_name``, ``value``."""

    def to_struct(metric: str, column_name: Column, value: Column) -> Column:
        return struct(
            lit(metric).alias("metric"),
            column_name.alias("column_name"),
            value.alias("value"),
        )

    records = array_prepend(
        transform(
            map_entries("nulls"),
            lambda e: to_struct("null_count", e["key"], e["value"]),
        ),
        to_struct("row_count", lit(None).cast("string"), col("row_count")),
    )
    return counts.select("*", inline(records)).drop("row_count", "nulls")


def compute_table_metrics(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and per-column null counts as ``metric``, ``column_name``, ``value``."""
    return unpivot_metrics(count_nulls(rows, by))


class WriteProfile:
    """Collects row and null counts while ``rows`` is written, without an extra scan.

    Write ``self.rows`` directly. Only a job's final stage counts each task exactly once; an
    earlier stage would double-count partitions recomputed after an executor is lost.
    """

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        non_null_counts = (
            count(quoted(name)).alias(str(i)) for i, name in enumerate(rows.columns)
        )
        self.rows = rows.observe(
            self._observation, count("*").alias("rows"), *non_null_counts
        )

    def row_count(self) -> int:
        """Return the number of rows written."""
        return self._observation.get["rows"]

    def metrics(self) -> DataFrame:
        """Return the same metrics as ``compute_table_metrics`` for the rows written."""
        observed = self._observation.get
        columns = self.rows.columns
        null_counts = [observed["rows"] - observed[str(i)] for i in range(len(columns))]
        counts = create_single_row_df(
            self.rows.sparkSession,
            row_count=lit(observed["rows"]).cast("long"),
            nulls=map_from_arrays(lit(columns), lit(null_counts).cast("array<long>")),
        )
        return unpivot_metrics(counts)


def approx_profile(rows: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for every column."""
    indices = [str(i) for i in range(len(rows.columns))]
    fingerprints = rows.select(
        *(fingerprint(quoted(name)) for name in rows.columns)
    ).toDF(*indices)
    partial_aggs = fingerprints.groupBy(merge_group_key()).agg(
        count("*").alias("rows"),
        *(count(index).alias(f"values_{index}") for index in indices),
        *(distinct_sketch(index).alias(f"sketch_{index}") for index in indices),
    )
    records = explode_records(
        {
            "column_name": name,
            "row_count": total("rows"),
            "null_count": total("rows") - total(f"values_{index}"),
            "approx_distinct": hll_sketch_estimate(hll_union_agg(f"sketch_{index}")),
        }
        for name, index in zip(rows.columns, indices)
    )
    return partial_aggs.select(records)
