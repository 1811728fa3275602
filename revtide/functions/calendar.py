"""Calendar arithmetic.

Plans represent months as integer offsets from January 1970. Integers are cheap to compare
and explode and, unlike date sequences, do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)


def month_index(date_col: Column | str) -> Column:
    """Convert a date column to the number of months since January 1970."""
    return F.year(date_col) * 12 + F.month(date_col) - (EPOCH.year * 12 + 1)


def month_index_from_date(day: date) -> int:
    """Convert a Python date to a month index, consistent with :func:`month_index`."""
    return (day.year - EPOCH.year) * 12 + day.month - 1


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month ``month_offset`` months after ``day``."""
    years, month = divmod(month_index_from_date(day) + month_offset + 1, 12)
    return date(EPOCH.year + years, month + 1, 1) - timedelta(days=1)


def first_day(month: Column | str) -> Column:
    """Convert a month index to the first day of that month."""
    return F.add_months(F.lit(EPOCH), month)


def explode_range(start: Column, end: Column) -> Column:
    """Emit one row per integer in ``[start, end]``, or none if the bounds are reversed or null."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a literal comparable to ``loaded_at``, treating naive datetimes as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
