"""Load event files by header name to support files with reordered columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    lower,
    min_by,
    regexp_replace,
    substring_index,
    transform,
)

from clickmill.functions.conditions import all_not_null
from clickmill.functions.parsing import split_fields, unquote_field
from clickmill.operators.skew import lookup_join
from clickmill.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from clickmill.sources.csv_files import parse_columns
from clickmill.sources.drop_folder import parse_batch_date
from clickmill.workspace import materialize


def load_by_header(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines into events, adding ``batch_date`` and ``file_name``.

    Header matching ignores case and punctuation, so ``userId`` maps to ``user_id``. Columns missing
    from a file's header are null for that file, and columns not in the schema are dropped.
    """
    header_names = transform(
        split_fields(min_by("line", "line_no")), _normalize_column_name
    )
    column_indices = transform(
        lit(list(EVENT_COLUMNS)),
        lambda name: array_position(header_names, _normalize_column_name(name)) - 1,
    )
    file_layouts = materialize(
        lines.groupBy("path")
        .agg(
            parse_batch_date("path").alias("batch_date"),
            F.min("line_no").alias("header_no"),
            column_indices.alias("places"),
        )
        .filter(all_not_null("batch_date"))
    )
    raw_columns = {
        name: unquote_field(get("fields", col("places")[i]))
        for i, name in enumerate(EVENT_COLUMNS)
    }
    file_name = substring_index("path", "/", -1).alias("file_name")
    return (
        lookup_join(lines, file_layouts, ["path"], "inner")
        .filter((col("line_no") > col("header_no")) & (col("line") != ""))
        .withColumn("fields", split_fields("line"))
        .withColumns(raw_columns)
        .select(*parse_columns(EVENT_SCHEMA), "batch_date", file_name)
    )


def _normalize_column_name(name: Column) -> Column:
    return regexp_replace(lower(name), "[^a-z0-9]", "")
