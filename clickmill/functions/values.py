"""Helper expressions for event and sales columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

PRODUCT_PAGE_PREFIX = "/product/"


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = col(name).cast("double")
    return when(F.abs(value) < float("inf"), value)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def first_non_null_by(name: str, *order_by: Column | str) -> Column:
    """Aggregate to the first non-null value by ``order_by``, breaking ties by smallest value."""
    sort_key = struct(*order_by, col(name).alias("value"))
    return F.min(when(col(name).isNotNull(), sort_key))["value"]


def strip_query_string(uri: Column | str) -> Column:
    """Remove the query string from a URI."""
    return substring_index(uri, "?", 1)


def parse_canonical_id(text: Column) -> Column:
    """Parse a canonical decimal integer. Forms such as ``07``, ``7.0`` or `` 7`` return null."""
    number = text.try_cast("long")
    return when(number.cast("string") == text, number)


def viewed_product_id() -> Column:
    """Extract the product id from the URI of a ``product`` event; null for any other row."""
    is_view = is_event("product") & col("uri").startswith(PRODUCT_PAGE_PREFIX)
    return when(
        is_view,
        parse_canonical_id(
            substr(strip_query_string("uri"), lit(len(PRODUCT_PAGE_PREFIX) + 1))
        ),
    )


def is_event(event_type: str) -> Column:
    """Return whether the row's ``event_type`` matches exactly; false if it is null."""
    return col("event_type").eqNullSafe(event_type)


def is_cancelled() -> Column:
    """Return whether the order or item was cancelled; false if its status is null."""
    return col("status").eqNullSafe("Cancelled")
