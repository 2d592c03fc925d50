"""Helpers for timezone-naive (wall-clock) timestamps.

Meters record local time, so 02:30 is a valid reading time even during a DST transition. Spark's formatting,
truncation and difference functions depend on the session time zone, so these helpers avoid them.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# YYYY-MM-DD with an optional HH:MM[:SS]. A plain cast would also accept a year alone, a time zone or year 0.
TIME_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?+)?+ *+\z"


def time_literal(value: date | datetime) -> Column:
    """Convert a Python datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Convert a Python date to a literal via a string, avoiding time zone and Julian calendar shifts."""
    return F.lit(day.isoformat()).cast("date")


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return the timestamp for a run's rows, truncated to seconds: ``now`` if given, otherwise the current time."""
    return (now or datetime.now()).replace(microsecond=0, tzinfo=None)


def try_timestamp(text: Column) -> Column:
    """Parse a timestamp from a feed, returning null for unsupported formats and invalid dates."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def event_date(time_col: str) -> Column:
    """Extract the date from a timestamp column."""
    return F.col(time_col).cast("date")


def month_start(time_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(event_date(time_col), "month")


def to_date_key(time_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer key."""
    return (
        F.year(time_col) * 10_000 + F.month(time_col) * 100 + F.dayofmonth(time_col)
    ).cast("bigint")


def to_month_key(time_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyymm integer key."""
    return (F.year(time_col) * 100 + F.month(time_col)).cast("bigint")


def from_date_key(key_col: str) -> Column:
    """Convert a yyyymmdd key column to a date."""
    date_key = F.col(key_col)
    return F.make_date(
        F.floor(date_key / 10_000), F.floor(date_key / 100) % 100, date_key % 100
    )


def date_to_key(day: date) -> int:
    """Convert a Python date to a yyyymmdd integer key."""
    return day.year * 10_000 + day.month * 100 + day.day


def key_to_date(key: int) -> date:
    """Convert a yyyymmdd integer key to a Python date."""
    return date(key // 10_000, key // 100 % 100, key % 100)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, treating every day as 24 hours."""
    return (end - start).cast("bigint")


def epoch_seconds(time_col: str) -> Column:
    """A time column as seconds since 1970-01-01 00:00:00."""
    return seconds_between(time_literal(date(1970, 1, 1)), F.col(time_col))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds back to a timestamp. Inverse of `epoch_seconds`."""
    return time_literal(date(1970, 1, 1)) + seconds.cast("interval second")


def from_epoch_days(days: Column) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return F.date_from_unix_date(days.cast("int"))


def period_number(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing an epoch second. Indexes before 1970 are negative."""
    return F.floor(seconds / period_seconds)
