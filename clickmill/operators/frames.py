"""Small helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from clickmill.functions.conditions import all_of


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns."""
    return spark.range(1, numPartitions=1).select(
        *(c.alias(n) for n, c in columns.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each one's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a ``select`` expression that explodes each input row into one row per record.

    Record values may be columns or literals.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
