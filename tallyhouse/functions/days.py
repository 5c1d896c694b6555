"""Date and timestamp helpers.

The filters compare the raw column with literals instead of truncating it, to allow predicate
pushdown. Parquet supports this only for timezone-aware timestamps; others need partition pruning.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def is_on_or_before_day(timestamp: str, day: date) -> Column:
    """Check whether the timestamp falls on or before ``day``."""
    return F.col(timestamp) <= datetime.combine(day, time.max).isoformat()


def is_on_day(timestamp: str, day: date) -> Column:
    """Check whether the timestamp falls on ``day``."""
    return (F.col(timestamp) >= day.isoformat()) & is_on_or_before_day(timestamp, day)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to an integer number of microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_microseconds(duration)} microseconds"


def floor_to(micros: Column, duration: timedelta) -> Column:
    """Round ``micros`` toward negative infinity to a multiple of ``duration``."""
    return micros - F.pmod(micros, F.lit(to_microseconds(duration)))


def utc_instant(timestamp: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, regardless of the session time zone."""
    since_epoch = F.col(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of an instant, regardless of the session time zone."""
    midnight_micros = floor_to(F.unix_micros(instant), ONE_DAY)
    return F.date_from_unix_date(
        (midnight_micros / to_microseconds(ONE_DAY)).cast("int")
    )


def inclusive_range(first: Column, last: Column) -> Column:
    """Return the integers or dates from ``first`` to ``last`` inclusive; null if there are none."""
    return F.when(first <= last, F.sequence(first, last))
