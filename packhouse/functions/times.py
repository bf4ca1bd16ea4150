"""Date and time helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the ``interval``-wide bucket of ``timestamp``, from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    interval_micros = lit(to_micros(interval))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, interval_micros), interval_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month of a timestamp."""
    return trunc(utc_day(timestamp), "month")


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp, treating a day as exactly 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))
