"""Check event file deliveries for missing or late files, header mismatches and malformed lines.

``lines`` is a DataFrame with ``path``, ``line_no``, ``line`` and ``landed_at``, read from an
archive or returned by ``read_event_lines``. A file's header is its lowest-numbered line.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    from_csv,
    inline,
    lit,
    min_by,
    nullifzero,
    octet_length,
    size,
    split,
    struct,
    zip_with,
)
from pyspark.sql.types import StringType

from clickmill.functions.conditions import all_null, concat_matching_names, all_not_null
from clickmill.functions.parsing import field_count, is_unparseable
from clickmill.functions.times import run_date_for_batch, utc_time
from clickmill.operators.intervals import build_date_spine
from clickmill.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from clickmill.sources.csv_files import LINE_OPTIONS, to_string_schema
from clickmill.sources.drop_folder import parse_batch_date

# The nightly run starts at 00:10 UTC and waits three minutes for the previous day's files.
GRACE_PERIOD = timedelta(minutes=13)


def is_late() -> Column:
    """Return whether a file landed after the nightly run's cutoff for its ``batch_date``."""
    return col("landed_at") > utc_time(
        run_date_for_batch("batch_date"), GRACE_PERIOD.seconds
    )


def list_event_files_from_lines(lines: DataFrame) -> DataFrame:
    """Build the same file listing as ``list_event_files`` from a DataFrame of lines."""
    return _aggregate_by_event_file(
        lines,
        F.sum(octet_length("line") + 1).alias("bytes"),
        F.max("landed_at").alias("landed_at"),
    )


def summarize_daily_arrivals(
    files: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the event file count, total size and late file count for every day in the range."""
    daily_arrivals = files.groupBy("batch_date").agg(
        count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        lit(True).alias("ready"),
        count_if(is_late()).alias("late_files"),
        F.max("landed_at").alias("last_landed_at"),
    )
    date_spine = build_date_spine(
        files.sparkSession, start_date, end_date, "batch_date"
    )
    return date_spine.join(daily_arrivals, "batch_date", "left").fillna(0).fillna(False)


def check_headers(lines: DataFrame) -> DataFrame:
    """Report the first position at which each event file's header differs from the schema."""
    files = _aggregate_by_event_file(
        lines,
        min_by("line", "line_no").alias("header"),
        count_if(col("line") != "").alias("filled_lines"),
    )
    header_names = split("header", ",")
    matches = zip_with(
        header_names, lit(list(EVENT_COLUMNS)), lambda a, b: a.eqNullSafe(b)
    )
    return files.select(
        "path",
        size(header_names).alias("header_fields"),
        nullifzero(array_position(matches, False)).cast("int").alias("first_mismatch"),
        (col("filled_lines") - (col("header") != "").cast("int")).alias("data_rows"),
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Find data lines that would be padded, truncated or have unparseable fields nulled on load."""
    parse_failures = {
        field.name: is_unparseable(col("fields")[field.name], field.dataType)
        for field in EVENT_SCHEMA
        if field.dataType != StringType()
    }
    diagnostics = struct(
        field_count("line").alias("field_count"),
        concat_matching_names(parse_failures).alias("bad_columns"),
    )
    # Filter inside the generator so Spark does not duplicate the parsing in a separate filter.
    line_errors = F.filter(
        array(diagnostics),
        lambda f: (f["field_count"] != len(EVENT_SCHEMA)) | (f["bad_columns"] != ""),
    )
    # Use an outer join: Spark would push an anti join below the parsing and shuffle all lines.
    headers = lines.groupBy("path").agg(
        F.min("line_no").alias("line_no"), lit(1).alias("header")
    )
    return (
        lines.filter(parse_batch_date("path").isNotNull() & (col("line") != ""))
        .withColumn(
            "fields",
            from_csv(
                "line", to_string_schema(EVENT_SCHEMA).simpleString(), LINE_OPTIONS
            ),
        )
        .select("path", "line_no", inline(line_errors), "line")
        .join(headers, ["path", "line_no"], "left")
        .filter(all_null("header"))
        .drop("header")
    )


def _aggregate_by_event_file(lines: DataFrame, *agg_exprs: Column) -> DataFrame:
    files = lines.groupBy("path").agg(
        parse_batch_date("path").alias("batch_date"), *agg_exprs
    )
    return files.filter(all_not_null("batch_date"))
