"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    regexp_replace,
    sequence,
    size,
    transform,
    translate,
)

from clickmill.functions.values import quoted

_SUM_BLOCK = 256


def alias_columns_by_position(df: DataFrame) -> list[Column]:
    """Alias every column by position to avoid name collisions with intermediate columns."""
    return [quoted(name).alias(f"_own{index}") for index, name in enumerate(df.columns)]


def restore_columns(df: DataFrame, added_cols: Sequence[str]) -> list[Column]:
    """Undo ``alias_columns_by_position`` and append ``added_cols``, replacing same-named columns."""
    original_cols = (
        (index, name)
        for index, name in enumerate(df.columns)
        if name.lower() not in added_cols
    )
    return [
        *(col(f"_own{index}").alias(name) for index, name in original_cols),
        *map(col, added_cols),
    ]


def null_as_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_matching_chars(text: Column, character_class: str) -> Column:
    """Count the code points that match a regex character class such as ``[a-z]``."""
    return F.length(text) - F.length(regexp_replace(text, f"{character_class}+", ""))


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at each reference, and for each element inside a lambda.
    """
    return transform(array(value), fn)[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of all preceding elements for each element of an array.

    Block sums are precomputed so that this scales to arrays of a million elements.
    """

    def scan(values: Column) -> Column:
        def sum_slice(start: Column, length: Column | int) -> Column:
            return array_sum(F.slice(values, start + 1, length))

        def sum_prefix(block_sums: Column, index: Column) -> Column:
            full_blocks = (index / _SUM_BLOCK).cast("int")
            offset = index % _SUM_BLOCK
            return array_sum(F.slice(block_sums, 1, full_blocks)) + sum_slice(
                index - offset, offset
            )

        block_starts = sequence(lit(0), size(values), lit(_SUM_BLOCK))
        return bind_once(
            transform(block_starts, lambda start: sum_slice(start, _SUM_BLOCK)),
            lambda block_sums: transform(
                values, lambda _, index: sum_prefix(block_sums, index)
            ),
        )

    return bind_once(numbers, scan)
