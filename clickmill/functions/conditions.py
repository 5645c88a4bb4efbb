"""Multi-column predicates for filters and joins."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    nullif,
    split,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*col_names: str) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(col(name).isNotNull() for name in col_names)


def all_null(*col_names: str) -> Column:
    """Return true where all of the columns are null."""
    return all_of(col(name).isNull() for name in col_names)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def has_allowed_values(values_by_column: Mapping[str, Sequence]) -> Column:
    """Return true where each column exactly matches an allowed value. Null never matches."""
    return all_of(col(name).isin(*values) for name, values in values_by_column.items())


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Explode the names of the conditions that are true into one row each. Use in ``select``."""
    return explode(split(nullif(concat_matching_names(conditions), lit("")), ","))
