"""Helpers for reading and writing Parquet tables and running SQL over DataFrames."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.values import quoted
from clickmill.parallel import run_in_parallel


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Call ``read_table`` for each name, listing the tables' files in parallel."""
    return run_in_parallel(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the entire table at ``path`` with ``df``."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def write_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` with ``write_table`` and return the table read back from storage."""
    write_table(df, path, *partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(quoted, df.columns))


def run_sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temp view named after its keyword, then run ``statement``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
