"""Expressions that derive a synthetic user id from a session's rank."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    concat,
    greatest,
    lit,
    startswith,
)

# Synthetic id format: fake_id_<1-based number>_<yyyy-MM-dd>.
SYNTHETIC_PREFIX = "fake_id_"


def group_size(avg_sessions_per_user: Column | str) -> Column:
    """Return sessions per synthetic user: the real-user mean, rounded half to even, at least 1."""
    return greatest(bround(avg_sessions_per_user).cast("long"), lit(1))


def count_full_groups(session_count: Column | str, size: Column | str) -> Column:
    """Return the number of complete groups of ``size`` sessions."""
    return call_function("div", session_count, size)


def synthetic_id(group_index: Column, id_date: Column) -> Column:
    """Build a group's synthetic user id. Group indexes are 0-based and id numbers are 1-based."""
    number = (group_index + 1).cast("string")
    return concat(lit(SYNTHETIC_PREFIX), number, lit("_"), id_date.cast("string"))


def is_synthetic(user_id: Column | str) -> Column:
    """Return true where the user id has the synthetic prefix."""
    return startswith(user_id, lit(SYNTHETIC_PREFIX))
