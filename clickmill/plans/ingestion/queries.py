"""Validate and load the drop folder lines archived in the ``landing_lines`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans.ingestion import deliveries
from clickmill.plans.ingestion.by_header import load_by_header
from clickmill.plans.period import LAST_DAY, LAST_DELIVERY_DAY
from clickmill.sources.tables import read_table, save_table
from clickmill.workspace import new_scratch_path


def batch_arrivals(
    spark: SparkSession,
    data_dir: str,
    start_date: date = LAST_DAY,
    end_date: date = LAST_DELIVERY_DAY,
) -> DataFrame:
    """Report each day's event file arrival status, total size and late file count."""
    files = deliveries.list_event_files_from_lines(
        read_table(spark, data_dir, "landing_lines")
    )
    return deliveries.summarize_daily_arrivals(files, start_date, end_date)


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check headers against the schema. Fields map by position, so mismatches can misalign them."""
    return deliveries.check_headers(read_table(spark, data_dir, "landing_lines"))


def load_event_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event files by header name so that reordered columns are read correctly."""
    return load_by_header(read_table(spark, data_dir, "landing_lines"))


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine lines that permissive parsing would silently corrupt, with failure reasons."""
    malformed = deliveries.find_malformed_lines(
        read_table(spark, data_dir, "landing_lines")
    )
    return save_table(
        malformed, f"{output_root or new_scratch_path(spark, 'deliveries')}/quarantine"
    )
