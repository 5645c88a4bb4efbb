"""Ingest CSV events into a cleaned Parquet batch, either nightly or from a single export."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.profiling import WriteProfile
from clickmill.plans.cleaning.clean import DEFAULT_RULES, CleaningRules
from clickmill.plans.cleaning.publish import publish_batch
from clickmill.plans.identity.imputation import get_batch_date
from clickmill.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from clickmill.sources.batches import EXPORT_AREA, get_batch_path
from clickmill.sources.csv_files import read_declared
from clickmill.sources.drop_folder import read_event_files
from clickmill.sources.filesystem import configure_storage
from clickmill.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """Batch date, output path and row counts of one ingestion run."""

    batch_date: date
    folder: str
    rows_in: int
    rows_out: int


def ingest_day(
    spark: SparkSession,
    run_date: date,
    input_root: str,
    output_root: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    landed_by: datetime | None = None,
    storage: Mapping[str, str] | None = None,
) -> IngestionResult:
    """Load, profile, clean and publish the event files for the day before ``run_date``.

    A rerun overwrites that day's output and metrics without affecting other days.

    Args:
        input_root: Directory or object store URI containing ``events_input``.
        output_root: Directory or object store URI for ``events_output`` and ``run_metrics``.
        landed_by: Cutoff time. Files that landed later are excluded.
        storage: Hadoop configuration needed to access the roots, such as ``s3a_settings()``.

    Raises:
        NoEventFiles: The day has no event files. Nothing is written.
    """
    configure_storage(spark, storage or {})
    batch_date = get_batch_date(run_date)
    events = read_event_files(spark, input_root, batch_date, landed_by).select(
        *EVENT_COLUMNS
    )
    return _ingest(
        events, run_date, get_batch_path(output_root, batch_date), output_root, rules
    )


def ingest_export(
    spark: SparkSession,
    run_date: date,
    input_path: str,
    output_root: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> IngestionResult:
    """Load, profile, clean and publish one CSV export (a file or a directory of part files).

    Exports are always deduplicated and validated, and blank lines are skipped. Events are written
    to ``cleaned_data/cleaned_events_batch_<run date>`` and metrics to
    ``cleaned_data/run_metrics``, overwriting any earlier run for that date.

    Raises:
        FileNotFoundError: The export is missing. Nothing is written.
    """
    events = read_declared(spark, input_path, EVENT_SCHEMA, skip_blank=True)
    output_path = get_batch_path(output_root, run_date, EXPORT_AREA)
    metrics_root = f"{output_root}/{EXPORT_AREA}"
    return _ingest(
        events, run_date, output_path, metrics_root, replace(rules, clean_always=True)
    )


def _ingest(
    parsed_df: DataFrame,
    run_date: date,
    output_path: str,
    metrics_root: str,
    rules: CleaningRules,
) -> IngestionResult:
    raw_profile = WriteProfile(parsed_df)
    with scratch_scope(parsed_df.sparkSession):
        # Materialize to parse the CSV once: cleaning makes several passes, most over two columns.
        events = materialize(raw_profile.rows)
        rows_out = publish_batch(
            events, run_date, output_path, metrics_root, rules, raw_profile.metrics()
        )
    result = IngestionResult(
        get_batch_date(run_date), output_path, raw_profile.row_count(), rows_out
    )
    log.info("Finished %s", result)
    return result
