"""Permissive readers for CSV files with a header. Malformed fields become null; rows are kept."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    from_csv,
    inline,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clickmill.functions.parsing import is_unparseable, parse
from clickmill.functions.values import quoted
from clickmill.parallel import run_in_parallel
from clickmill.sources.filesystem import escape_glob, exists, glob, has_file, is_hidden
from clickmill.workspace import scratch_copy

# Missing fields are padded with nulls and extra ones dropped. A quote is escaped by doubling it.
LINE_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}
FILE_OPTIONS = {**LINE_OPTIONS, "header": "true"}

# Candidate types for schema inference, narrowest first. String is the fallback for any column.
INFERRED_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}


def to_string_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every field as a string, for reading raw values before parsing."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def parse_columns(schema: StructType) -> list[Column]:
    """Return expressions that parse each ``to_string_schema(schema)`` column to its declared type."""
    return [
        parse(quoted(field.name), field.dataType).alias(field.name) for field in schema
    ]


def is_blank(line: Column) -> Column:
    """Match lines with only spaces and control characters, which Spark's CSV reader skips."""
    return line.rlike(r"\A[\x00-\x20]*\z")


@dataclass(frozen=True)
class CsvFiles:
    """A reader for CSV files that each begin with a header.

    Attributes:
        paths: Files, or directories to search recursively.
        name_filter: A glob that file names must match.
        chosen: A predicate on Spark's ``_metadata`` column. Only matching files are opened.
        skip_blank: Skip whitespace-only lines, including any before the header. Otherwise a
            file's first line is always the header, and every subsequent non-empty line is a row.
    """

    spark: SparkSession
    paths: list[str]
    name_filter: str = "*"
    chosen: Column | None = None
    skip_blank: bool = False

    def fields(
        self, schema: StructType | None = None, origin: bool = False
    ) -> DataFrame:
        """Read all columns as strings, named by position from ``schema`` or else from the header.

        With ``origin``, add a ``_file_path`` column with the source path as reported by Spark.
        """
        path_cols = [col("_metadata.file_path").alias("_file_path")] if origin else []
        raw_df = self._load("csv", schema and to_string_schema(schema), **FILE_OPTIONS)
        df = raw_df.select("*", *path_cols)
        if self.skip_blank:
            return df
        fields = from_csv("line", raw_df.schema.toDDL(), LINE_OPTIONS).alias("fields")
        skipped_df = self._lines_passed_over(schema is not None).select(
            fields, "_file_path"
        )
        return df.union(
            skipped_df.select("fields.*", *(["_file_path"] if origin else []))
        )

    def _lines_passed_over(self, has_explicit_schema: bool) -> DataFrame:
        """Recover the lines Spark skips: blank lines and the first row after a blank header.

        Each input split is scanned without CSV parsing, and only the recovered lines are shuffled.
        """
        lines_df = self._load("text").select(
            col("_metadata.file_path").alias("_file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
        indexed_line = struct("serial", "line")
        is_blank_line = is_blank(col("line"))
        is_first_split = col("split") == 0
        consumed_header = when(
            is_first_split & has_explicit_schema,
            F.min(when(~is_blank_line, indexed_line)),
        )
        blank_lines = collect_list(
            when(is_blank_line & (col("line") != ""), indexed_line)
        )
        return (
            lines_df.groupBy("_file_path", "split")
            .agg(
                array_append(blank_lines, consumed_header).alias("lost"),
                when(is_first_split, F.min("serial")).otherwise(-1).alias("header"),
            )
            .select("_file_path", "header", inline("lost"))
            .filter("serial > header")
        )

    def _load(
        self, kind: str, schema: StructType | None = None, **options: str
    ) -> DataFrame:
        # Recursive lookup stops Spark from treating unexpected subdirectories as partitions.
        listing_options = {
            "pathGlobFilter": self.name_filter,
            "recursiveFileLookup": "true",
        }
        df = self.spark.read.load(
            self.paths, kind, schema, **listing_options, **options
        )
        return df if self.chosen is None else df.filter(self.chosen)


def read_declared(
    spark: SparkSession, path: str, schema: StructType, skip_blank: bool = False
) -> DataFrame:
    """Read a file or directory with ``schema``, matching fields by position, not by header name."""
    raw_df = CsvFiles(
        spark, _resolve_readable_paths(spark, path), skip_blank=skip_blank
    ).fields(schema)
    return raw_df.select(*parse_columns(schema))


def read_inferred(
    spark: SparkSession, path: str, skip_blank: bool = False
) -> DataFrame:
    """Read a file or directory, taking names from the header and inferring types from all values."""
    raw_df = CsvFiles(
        spark, _resolve_readable_paths(spark, path), skip_blank=skip_blank
    ).fields()
    return raw_df.select(*parse_columns(infer_schema(raw_df)))


def _resolve_readable_paths(spark: SparkSession, path: str) -> list[str]:
    """Resolve ``path`` to paths Spark can read. Raise ``FileNotFoundError`` if it does not exist.

    Spark ignores files whose names start with ``_`` or a dot. Such a file is read from a temporary
    copy if ``path`` names it directly or it is a ``.csv`` in that directory.
    """
    pattern = escape_glob(path)
    if not exists(spark, pattern):
        raise FileNotFoundError(f"Nothing is at {path}")
    if is_hidden(path) and has_file(spark, pattern):
        return [scratch_copy(spark, path)]
    hidden_files = glob(spark, f"{pattern}/[_.]*.csv")
    return [
        pattern,
        *run_in_parallel(
            spark, *(partial(scratch_copy, spark, file) for file in hidden_files)
        ),
    ]


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type that can parse all values of each string column, in one pass."""

    def infer_column_type(column: Column) -> Column:
        candidate_types = [
            when(~bool_or(is_unparseable(column, data_type)), type_name)
            for type_name, data_type in INFERRED_TYPES.items()
        ]
        return when(count(column) > 0, coalesce(*candidate_types)).otherwise("string")

    type_names = raw_df.agg(
        array(*(infer_column_type(quoted(name)) for name in raw_df.columns))
    ).first()[0]
    return StructType(
        [
            StructField(name, INFERRED_TYPES[type_name])
            for name, type_name in zip(raw_df.columns, type_names)
        ]
    )
