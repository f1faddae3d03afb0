"""Time arithmetic on UTC instants.

A day is exactly 24 hours: subtracting days works on the epoch value so that
no session time zone or clock change can shift a cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def timestamp_subtract_days(ts: Column, days: int) -> Column:
    """``ts`` minus ``days`` times 24 hours."""
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(days * MICROS_PER_DAY))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant (the session runs in UTC)."""
    return F.to_date(ts)


def utc_month(ts: Column) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(F.to_date(ts), "month")


def whole_days_between(later: Column, earlier: Column) -> Column:
    """floor((later - earlier) / 24 hours), negative when ``later`` is earlier."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("bigint")
