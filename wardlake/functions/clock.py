"""Date and time arithmetic on timezone-naive timestamps.

Differences count the boundaries crossed, not elapsed units: 10:59 to 11:01 is one hour, and a stay
from 23:50 to 00:10 is one day. Values are never converted to timezone-aware timestamps, so results
are independent of the session time zone.
"""

import calendar
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    hour,
    lit,
    minute,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def shift_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def first_of_month(as_of: datetime, months_back: int = 0) -> datetime:
    """Return midnight on the first day of the month, ``months_back`` months before ``as_of``."""
    return datetime.combine(
        shift_months(as_of.date().replace(day=1), -months_back), time.min
    )


def timestamp_lit(ts: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain ``lit`` would apply the session time zone."""
    return lit(ts.isoformat()).cast("timestamp_ntz")


def days_ago(as_of: datetime, days: int) -> Column:
    """Return the timestamp exactly ``days`` * 24 hours before ``as_of``."""
    return timestamp_lit(as_of - timedelta(days=days))


def midnight(as_of: datetime, *, days_back: int = 0, months_back: int = 0) -> Column:
    """Return the start of the ``as_of`` date, shifted back by the given months and days."""
    day = shift_months(as_of.date(), -months_back) - timedelta(days=days_back)
    return timestamp_lit(datetime.combine(day, time.min))


def day_start(ts: Column | str, offset_days: int = 0) -> Column:
    """Truncate ``ts`` to the day and add ``offset_days`` days."""
    return date_add(to_date(ts), offset_days).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour."""
    return timestamp_add("HOUR", hour(ts), day_start(ts))


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing ``ts``."""
    return trunc(to_date(ts), "month")


def epoch_day(ts: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the date of ``ts``."""
    return unix_date(to_date(ts))


def age(as_of: datetime, birth_date: Column | str = "date_of_birth") -> Column:
    """Return age as the ``as_of`` year minus the birth year, ignoring month and day."""
    return (as_of.year - F.year(birth_date)).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count day boundaries crossed from ``start`` to ``end``; negative if they are reversed."""
    return datediff(end, start).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count hour boundaries crossed from ``start`` to ``end``."""
    return days_between(start, end) * 24 + hour(end) - hour(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count minute boundaries crossed from ``start`` to ``end``."""
    return hours_between(start, end) * 60 + minute(end) - minute(start)


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in seconds, as a decimal."""
    return (col(end) - col(start)).cast("decimal(20,6)")
