"""Dates and durations in UTC, whatever the time zone of the session."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def epoch_period_index(time: Column | str, seconds: int) -> Column:
    """Which period of that many seconds, counted from 1970, the time falls in."""
    return floor(unix_seconds(time) / seconds)


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of a time."""
    return date_from_unix_date(epoch_period_index(time, SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The start of the UTC hour that holds a time."""
    return timestamp_seconds(
        epoch_period_index(time, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_time(day: Column | date, seconds_after_midnight: int = 0) -> Column:
    """The instant at which a UTC day starts, or that many seconds later."""
    midnight = unix_date(lit(day)).cast("long") * SECONDS_PER_DAY
    return timestamp_seconds(midnight + seconds_after_midnight)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def run_date_for_batch(batch_date: Column | str) -> Column:
    """The date of the nightly run that processes a batch: the day after it."""
    return date_add(batch_date, 1)
