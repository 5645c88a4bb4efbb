"""The folder that event files are delivered to: ``<root>/events_input/<day>/events_*.csv``.

Names are case-sensitive. Other files and subfolders are ignored. A file has landed at its
modification time.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from clickmill.operators.ordering import compute_slice_offsets
from clickmill.schemas import EVENT_SCHEMA
from clickmill.sources.csv_files import (
    LINE_OPTIONS,
    CsvFiles,
    to_string_schema,
    parse_columns,
)
from clickmill.sources.filesystem import UNLIMITED_FILE_AGE_OPTIONS, has_file

_DATE_GLOB = "????-??-??"
_EVENT_FILE_GLOB = "events_*.csv"
_EVENT_FILE_PATH_PATTERN = r"\Aevents_input/(\d{4}-\d\d-\d\d)/events_[^/]*\.csv\z"

# Pass Spark the daily directories and a name filter, since it would look up each match of a file
# glob individually. Recursive lookup stops it from treating unexpected subdirectories as partitions.
_LISTING_OPTIONS = {"pathGlobFilter": _EVENT_FILE_GLOB, "recursiveFileLookup": "true"}


class NoEventFilesError(FileNotFoundError):
    """Raised when no event files have been delivered for the requested day."""


def parse_batch_date(path: Column | str) -> Column:
    """Extract the batch date from a root-relative event file path; null for any other file."""
    return regexp_extract(path, _EVENT_FILE_PATH_PATTERN, 1).try_cast("date")


def read_event_files(
    spark: SparkSession,
    root: str,
    day: date | None = None,
    landed_by: datetime | None = None,
    skip_blank: bool = False,
) -> DataFrame:
    """Read the events for one day or all days, adding ``batch_date`` and ``file_name``.

    Raises ``NoEventFilesError`` if ``day`` is given and no event files have landed for it. See
    ``CsvFiles`` for ``skip_blank``.
    """
    file_filter = _is_in_day_folder()
    if landed_by:
        file_filter &= col("_metadata.file_modification_time") <= landed_by
    files = CsvFiles(
        spark,
        _find_delivered_paths(spark, root, day, landed_by),
        _EVENT_FILE_GLOB,
        file_filter,
        skip_blank,
    )
    return files.fields(EVENT_SCHEMA, origin=True).select(
        *parse_columns(EVENT_SCHEMA),
        _parse_folder_date("_file_path").alias("batch_date"),
        _percent_decode(substring_index("_file_path", "/", -1)).alias("file_name"),
    )


def stream_event_lines(
    spark: SparkSession, root: str, **source_options: str
) -> DataFrame:
    """Stream every line of incoming event files, parsed into event columns plus ``batch_date``.

    The stream cannot distinguish headers from data rows, so it emits both. Use it to detect which
    days have changed, and ``read_event_files`` to load their data.
    """
    options = _LISTING_OPTIONS | UNLIMITED_FILE_AGE_OPTIONS | source_options
    lines_df = (
        spark.readStream.options(**options)
        .text(_build_day_glob(root))
        .filter(_is_in_day_folder())
    )
    fields = from_csv(
        "value", to_string_schema(EVENT_SCHEMA).toDDL(), LINE_OPTIONS
    ).alias("fields")
    raw_df = lines_df.select(fields, _parse_folder_date().alias("batch_date")).select(
        "fields.*", "batch_date"
    )
    return raw_df.select(*parse_columns(EVENT_SCHEMA), "batch_date")


def list_event_files(spark: SparkSession, root: str) -> DataFrame:
    """List event files (``path``, ``batch_date``, ``bytes``, ``landed_at``) without opening them."""
    files_df = spark.read.load(
        _find_delivered_paths(spark, root), "binaryFile", **_LISTING_OPTIONS
    )
    return files_df.filter(_is_in_day_folder()).select(
        _percent_decode(_relative_file_path()).alias("path"),
        _parse_folder_date().alias("batch_date"),
        col("length").alias("bytes"),
        col("modificationTime").alias("landed_at"),
    )


def read_event_lines(
    spark: SparkSession, root: str, day: date | None = None
) -> DataFrame:
    """Read event files as text: ``path``, ``line_no`` (1-based), ``line`` and ``landed_at``.

    A large file is read in multiple splits. Lines are numbered within each split, then offset by
    the line counts of the preceding splits.
    """
    raw_df = spark.read.text(
        _find_delivered_paths(spark, root, day), **_LISTING_OPTIONS
    )
    lines_df = raw_df.filter(_is_in_day_folder()).select(
        _percent_decode(_relative_file_path()).alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
        col("_metadata.file_modification_time").alias("landed_at"),
    )
    with_offsets_df = lines_df.join(
        compute_slice_offsets(lines_df, ["path"], "split", "serial"), ["path", "split"]
    )
    line_no = (col("serial") + col("_offset")).alias("line_no")
    return with_offsets_df.select("path", line_no, "line", "landed_at")


def _build_day_glob(root: str, day: date | None = None) -> str:
    return f"{root}/events_input/{day or _DATE_GLOB}"


def _find_delivered_paths(
    spark: SparkSession,
    root: str,
    day: date | None = None,
    landed_by: datetime | None = None,
) -> list[str]:
    day_glob = _build_day_glob(root, day)
    if has_file(spark, f"{day_glob}/{_EVENT_FILE_GLOB}", landed_by):
        return [day_glob]
    if day:
        cutoff_suffix = f" and had landed by {landed_by}" if landed_by else ""
        raise NoEventFilesError(
            f"No file matches {day_glob}/{_EVENT_FILE_GLOB}{cutoff_suffix}"
        )
    return []


def _relative_file_path() -> Column:
    return substring_index("_metadata.file_path", "/", -3)


def _parse_folder_date(path_col: str = "_metadata.file_path") -> Column:
    day_and_name = substring_index(path_col, "/", -2)
    return substring_index(day_and_name, "/", 1).try_cast("date")


def _is_in_day_folder() -> Column:
    """Match files directly inside a daily input directory.

    The predicate only uses the path, so Spark prunes other files without opening them.
    """
    return (
        _relative_file_path().startswith("events_input/")
        & _parse_folder_date().isNotNull()
    )


def _percent_decode(uri_part: Column) -> Column:
    """Decode a percent-encoded file path reported by Spark, preserving literal plus signs."""
    decoded = url_decode(replace(uri_part, lit("+"), lit("%2B")))
    return when(uri_part.contains("%"), decoded).otherwise(uri_part)
