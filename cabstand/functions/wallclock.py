"""Arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first convert to the session time zone, which
shifts values around daylight saving transitions. These functions do not depend on that time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.functions.basics import ColumnOrName, to_column
from cabstand.schemas import DROPOFF_TIME, PICKUP_TIME

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return to_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(date_of(timestamp), "month")


def month_number(date: ColumnOrName) -> Column:
    """Return a month index that increases by one for each calendar month."""
    return F.year(date) * 12 + F.month(date)


def weekday_of(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return F.weekday(date_of(timestamp)) + 1


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return weekday_of(timestamp) > 5


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the day."""
    return date_of(timestamp).cast("timestamp_ntz")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp) + F.hour(timestamp).cast("interval hour")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    interval = to_column(end) - to_column(start)
    seconds = interval.cast("long")
    fraction = interval - seconds.cast("interval second")
    return seconds * SECOND + (fraction * SECOND).cast("long")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + to_column(micros) * F.expr("INTERVAL '0.000001' SECOND")


def floor_to(micros: ColumnOrName, interval_micros: int) -> Column:
    """Floor microseconds to a multiple of ``interval_micros``, including pre-epoch values."""
    return to_column(micros) - F.pmod(micros, interval_micros)


def trip_duration_micros() -> Column:
    """Return the trip duration in microseconds, negative if drop-off precedes pickup."""
    return micros_between(PICKUP_TIME, DROPOFF_TIME)


def is_duration_between(min_minutes: int, max_minutes: int) -> Column:
    """Check whether the trip duration is in an inclusive range; cheaper than computing minutes."""
    lower, upper = (
        F.lit(bound).cast("interval minute") for bound in (min_minutes, max_minutes)
    )
    return (F.col(DROPOFF_TIME) - F.col(PICKUP_TIME)).between(lower, upper)


def trip_duration_minutes() -> Column:
    """Return the trip duration in fractional minutes."""
    return trip_duration_micros() / MINUTE
