"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400
MICROS_PER_SECOND = 1_000_000


def period_number(instant: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_date(instant: Column) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_month(instant: Column) -> Column:
    """Return the first day of the month in UTC."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column) -> Column:
    """Return the hour of the day (0 to 23) in UTC."""
    return F.pmod(period_number(instant, HOUR), F.lit(24))


def hour_start(instant: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(instant, HOUR) * HOUR)
