"""UTC date expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def on_or_after(instant: Column, start_date: date) -> Column:
    """Check whether a timestamp is on or after the UTC date. Supports predicate pushdown."""
    return instant >= lit(datetime.combine(start_date, time.min, UTC))


def as_utc_timestamp(naive_time: Column) -> Column:
    """Interpret a date, a timezone-naive timestamp or the string form of either as UTC."""
    since_epoch = naive_time.cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for anything else."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def lookback_end_dates(day: Column, lookback_days: int) -> Column:
    """Return the end dates of all lookback windows that include `day`."""
    return array(*(date_add(day, offset) for offset in range(lookback_days + 1)))
