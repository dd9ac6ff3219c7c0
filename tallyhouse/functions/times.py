"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone, which shifts
timestamps that fall in a daylight saving gap. These functions avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_time_range(
    timestamp: Column, start: date | datetime, end: date | datetime
) -> Column:
    """Check ``start`` <= ``timestamp`` < ``end``, in a form that allows predicate pushdown."""
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    # Casting an interval truncates it to seconds, so scale up the fraction first. Casting via decimal is slower.
    seconds = (end - start).cast("bigint")
    fraction = end - start - seconds.cast("interval second")
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. The inverse of ``to_micros``."""
    return timestamp_literal(EPOCH) + lit(MICROSECOND) * micros


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``, which is non-decreasing in time.

    ``duration`` is the bucket size and must be a whole number of seconds.
    """
    return floor(
        (timestamp - timestamp_literal(EPOCH)).cast("bigint") / duration.total_seconds()
    )


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's time windows."""
    return f"{duration // MICROSECOND} microseconds"
