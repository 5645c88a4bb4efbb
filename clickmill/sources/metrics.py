"""Read and write the row and null counts that jobs record before and after transforming a table."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.times import run_date_for_batch
from clickmill.operators.frames import union_labelled
from clickmill.operators.profiling import WriteProfile, compute_table_metrics
from clickmill.parallel import run_in_parallel
from clickmill.sources.batches import EXPORT_AREA
from clickmill.sources.filesystem import exists
from clickmill.sources.tables import save_table, write_partitions, write_table

_DAILY_METRICS_SCHEMA = (
    "batch_date date, stage string, metric string, column_name string, value long"
)


def write_stage_metrics(
    metrics_df: DataFrame, root: str, stage: str, day: date
) -> None:
    """Overwrite the metrics partition for one day and stage in ``<root>/run_metrics``."""
    write_table(metrics_df, f"{root}/run_metrics/batch_date={day}/stage={stage}")


def write_daily_metrics(metrics_df: DataFrame, root: str) -> None:
    """Like ``write_stage_metrics``, but for every ``batch_date`` and ``stage`` in ``metrics_df``."""
    partition_cols = ["batch_date", "stage"]
    num_partitions = metrics_df.sparkSession.sparkContext.defaultParallelism
    write_partitions(
        metrics_df.repartition(num_partitions, *partition_cols),
        f"{root}/run_metrics",
        *partition_cols,
    )


def read_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Read all metrics recorded by daily runs under ``root``."""
    metrics_df = spark.read.schema(_DAILY_METRICS_SCHEMA).parquet(f"{root}/run_metrics")
    return metrics_df.select("batch_date", "stage", "metric", "column_name", "value")


def read_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read all ``nightly`` and ``export`` run counts, pivoted into ``raw`` and ``cleaned``."""
    job_roots = {"nightly": root, "export": f"{root}/{EXPORT_AREA}"}
    metrics_by_job = {
        job: read_daily_metrics(spark, job_root)
        for job, job_root in job_roots.items()
        if exists(spark, f"{job_root}/run_metrics")
    }
    if not metrics_by_job:
        raise FileNotFoundError(f"No run has recorded its counts under {root}")
    return (
        union_labelled("job", metrics_by_job)
        .groupBy(
            run_date_for_batch("batch_date").alias("run_date"),
            "job",
            "metric",
            "column_name",
        )
        .pivot("stage", ["raw", "cleaned"])
        .sum("value")
    )


def save_with_metrics(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Write ``transform(df)`` to ``path``, and the before and after counts to ``<path>_metrics``."""

    def write_metrics(metrics_df: DataFrame, stage: str) -> None:
        write_table(metrics_df, f"{path}_metrics/stage={stage}")

    def save_output() -> DataFrame:
        profile = WriteProfile(transform(df))
        stored_df = save_table(profile.rows, path)
        write_metrics(profile.metrics(), "after")
        return stored_df

    _, stored_df = run_in_parallel(
        df.sparkSession,
        lambda: write_metrics(compute_table_metrics(df), "before"),
        save_output,
    )
    return stored_df
