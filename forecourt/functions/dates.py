"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_GRAINS = ("week", "month", "quarter", "year")
_HOUR_SECONDS = 3600
_DAY_SECONDS = 86400


def time_bucket(date: Column | str, grain: str) -> Column:
    """Truncate `date` to the first day of its week (Monday), month, quarter or year."""
    if grain not in _GRAINS:
        raise ValueError(f"The grain must be one of {_GRAINS}, not {grain!r}.")
    return F.trunc(date, grain)


def period_start(grain: str) -> Column:
    """Truncate `collected_on` to `grain`, aliased as `week_start`, `month_start` and so on."""
    return time_bucket("collected_on", grain).alias(f"{grain}_start")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of days from `start` to `end`, or null if either is null."""
    return F.datediff(end, start)


def month_number(date: Column | str) -> Column:
    """Return a sequential calendar month index for use in range frames."""
    return F.year(date) * 12 + F.month(date)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )
