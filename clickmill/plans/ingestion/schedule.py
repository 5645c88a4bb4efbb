"""Backfill the nightly job over a date range, applying each run's file arrival cutoff."""

import logging
from collections.abc import Callable
from datetime import date, datetime, time, timedelta, timezone
from functools import partial
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickmill.functions.times import run_date_for_batch
from clickmill.operators.frames import create_empty_df, create_single_row_df
from clickmill.operators.intervals import build_date_spine
from clickmill.parallel import run_in_parallel
from clickmill.plans.cleaning.clean import DEFAULT_RULES, CleaningRules
from clickmill.plans.ingestion.deliveries import GRACE_PERIOD, is_late
from clickmill.plans.ingestion.nightly import ingest_day
from clickmill.sources.drop_folder import list_event_files
from clickmill.sources.filesystem import exists
from clickmill.sources.tables import write_table

log = logging.getLogger(__name__)

_RUN_RECORD = "run_date date, files long, rows_in long, rows_out long"


def run_days(
    spark: SparkSession,
    first_run: date,
    last_run: date,
    input_root: str,
    output_root: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    delivered: DataFrame | None = None,
    retries: int = 3,
    retry_delay: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Ingest each day whose files arrived by the cutoff and return the status of every run.

    Completed runs are recorded in ``<output_root>/runs`` and skipped after a restart. Days run in
    parallel, so missing input or repeated failures on one day do not block the others. A failed
    run's error is raised after the other runs finish.

    ``delivered`` lists the files that count as deliveries and defaults to ``list_event_files``.
    """
    if delivered is None:
        delivered = list_event_files(spark, input_root)
    runs_path = f"{output_root}/runs"

    def run_day(run_date: date, file_count: int) -> None:
        partition_path = f"{runs_path}/run_date={run_date}"
        if exists(spark, f"{partition_path}/_SUCCESS"):
            return
        cutoff = datetime.combine(run_date, time(), timezone.utc) + GRACE_PERIOD
        result = ingest_day(
            spark, run_date, input_root, output_root, rules=rules, landed_by=cutoff
        )
        counts = {
            "files": file_count,
            "rows_in": result.rows_in,
            "rows_out": result.rows_out,
        }
        columns = {name: lit(count).cast("long") for name, count in counts.items()}
        write_table(create_single_row_df(spark, **columns), partition_path)

    ready_runs = (
        delivered.filter(~is_late())
        .groupBy(run_date_for_batch("batch_date").alias("run_date"))
        .count()
        .filter(col("run_date").between(first_run, last_run))
    )
    jobs = [
        partial(run_day, run_date, file_count)
        for run_date, file_count in sorted(ready_runs.collect())
    ]
    run_in_parallel(
        spark, *(partial(_with_retries, job, retries, retry_delay) for job in jobs)
    )

    completed_runs = create_empty_df(spark, _RUN_RECORD)
    if exists(spark, runs_path):
        completed_runs = spark.read.schema(_RUN_RECORD).parquet(runs_path)
    status = when(col("files").isNull(), "no_input").otherwise("written")
    return (
        build_date_spine(spark, first_run, last_run, "run_date")
        .join(completed_runs, "run_date", "left")
        .select("run_date", status.alias("status"), "files", "rows_in", "rows_out")
        .fillna(0)
    )


def _with_retries(job: Callable[[], None], retries: int, delay: timedelta) -> None:
    for attempt in range(1, retries + 1):
        try:
            return job()
        except Exception:
            log.warning(
                "A run failed; retry %d of %d follows", attempt, retries, exc_info=True
            )
            sleep(delay.total_seconds())
    return job()
