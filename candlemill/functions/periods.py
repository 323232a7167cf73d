"""Calendar keys and run timestamps, all independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    substring_index,
    trunc,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400


def month_start(date: Column) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a month string."""
    return trunc(date, "month")


def month_key(date: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring_index(date.cast("string"), "-", 2)


def month_number(date: Column) -> Column:
    """Return a month index counted from year 0, so that consecutive months differ by one."""
    return year(date) * 12 + month(date)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the UTC month of a timestamp as `yyyy-MM`."""
    return month_key(utc_day(instant))


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return `now` or the current time, in UTC. Jobs call this once so that retried tasks use the same timestamp."""
    return (now or datetime.now(timezone.utc)).astimezone(timezone.utc)


def format_iso_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the ISO 8601 UTC format used in messages, e.g. `2024-03-05T21:14:07.120394+00:00`."""
    return timestamp.astimezone(timezone.utc).isoformat(timespec="microseconds")
