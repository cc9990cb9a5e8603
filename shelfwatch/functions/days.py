"""Date helpers. Days are always in UTC, regardless of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import ColumnOrName, to_column

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC for a Python date; the driver-side equivalent of `utc_midnight`."""
    return datetime.combine(day, time.min, UTC)


def is_on_day(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a timestamp falls on `day`, using a range to allow Parquet filter pushdown."""
    start = start_of_day(day)
    return (to_column(timestamp) >= start) & (
        to_column(timestamp) < start + timedelta(days=1)
    )


def is_in_timestamps(timestamp: ColumnOrName, micros: Iterable[int]) -> Column:
    """Check whether a timestamp is in a small set of `unix_micros`, allowing filter pushdown."""
    return to_column(timestamp).isin(
        [F.timestamp_micros(F.lit(value)) for value in micros]
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def leading_date(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-mm-dd date, returning null if it is missing or invalid."""
    return F.regexp_substr(text, F.lit(r"^(?!0000)\d{4}-\d\d-\d\d")).try_cast("date")
