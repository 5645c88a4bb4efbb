"""Strict parsing of text fields. Unparseable values become null and never fail a job.

A plain cast is too lenient for raw input files: it accepts ``2024`` as a timestamp, `` 7`` as an
integer and ``12d`` or ``NaN`` as a number, so the format is validated first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampType

_INTEGER = r"\A[+-]?\d+\z"
_NUMBER = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?: UTC|Z|[+-]\d\d(?::\d\d)?)"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, or return null. Timestamps without a time zone are UTC."""
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), value)
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_NUMBER), value)
    if isinstance(data_type, TimestampType):
        zoned_timestamp = when(text.rlike(rf"{_DATE_AND_TIME}{_ZONE}\z"), value)
        utc_timestamp = concat(text, lit("Z")).try_cast(data_type)
        return zoned_timestamp.when(text.rlike(rf"{_DATE_AND_TIME}\z"), utc_timestamp)
    return value


def is_unparseable(text: Column, data_type: DataType) -> Column:
    """Return true where the field is non-null but ``parse`` returns null."""
    return text.isNotNull() & parse(text, data_type).isNull()


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into raw fields. Commas inside double quotes are not delimiters."""
    return regexp_extract_all(concat(line, lit(",")), lit('((?:"[^"]*")+|[^,]*),'), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return nullif(when(is_quoted, unquoted).otherwise(field), lit(""))


def field_count(line: Column | str) -> Column:
    """Count the fields in a CSV line without extracting them."""
    return regexp_count(regexp_replace(line, '"[^"]*"', ""), lit(",")) + 1
