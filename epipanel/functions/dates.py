"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_start(date: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def week_start(date: Column | str = "date") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def week_number(date: Column | str = "date") -> Column:
    """Return a sequential Monday-to-Sunday week index; 1970-01-01, a Thursday, is in week 0."""
    return F.floor((F.unix_date(date) + 3) / 7).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def utc_date(instant: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
