"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal from microseconds since the Unix epoch."""
    return timestamp_micros(lit(micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def period_start(timestamp: Column | str, minutes: int) -> Column:
    """Floor a timestamp to the start of its ``minutes``-long interval, aligned to UTC midnight."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, minutes * 60))


def year_month_key(date: Column | str) -> Column:
    """Return a date's year and month as a sortable yyyyMM integer, such as 202506."""
    return year(date) * 100 + month(date)
