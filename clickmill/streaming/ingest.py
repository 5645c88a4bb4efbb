"""Streaming ingestion of event files, including late-arriving files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import run_date_for_batch
from clickmill.parallel import run_in_parallel
from clickmill.plans.cleaning.clean import DEFAULT_RULES, CleaningRules
from clickmill.plans.ingestion.nightly import ingest_day
from clickmill.sources.drop_folder import stream_event_lines
from clickmill.streaming.runner import RUN_ONCE, RunOptions, start


def start_ingest(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    rules: CleaningRules = DEFAULT_RULES,
    run: RunOptions = RUN_ONCE,
) -> StreamingQuery:
    """Start a query that reruns the nightly job only for days that receive new files.

    Synthetic IDs depend on the full day's data, so a new file can change existing IDs and cannot be
    cleaned in isolation. Each run overwrites its day, so replaying a micro-batch is idempotent.
    """

    def ingest_changed_days(batch_df: DataFrame, _batch_id: int) -> None:
        run_dates = (
            batch_df.select(run_date_for_batch("batch_date")).distinct().collect()
        )
        ingest_jobs = [
            partial(ingest_day, spark, run_date, input_root, output_root, rules=rules)
            for (run_date,) in sorted(run_dates)
        ]
        run_in_parallel(spark, *ingest_jobs)

    batch_dates_df = stream_event_lines(spark, input_root).select("batch_date")
    writer = batch_dates_df.writeStream.foreachBatch(ingest_changed_days)
    return start(spark, writer, output_root, "ingest", run)
