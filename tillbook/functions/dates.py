"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone and the current time."""

import calendar
from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month", "quarter", "year")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(ts: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return F.to_date(ts)


def period_start(ts: Column | str, period: str) -> Column:
    """Return the first day of the period containing ``ts``. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return (
        to_calendar_date(ts)
        if period == "day"
        else F.trunc(to_calendar_date(ts), period)
    )


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month."""
    return period_start(ts, "month")


def year_of(ts: Column | str) -> Column:
    """Return the calendar year as a long, matching the type of the counts in the reports."""
    return F.year(to_calendar_date(ts)).cast("long")


def month_index(ts: Column | str) -> Column:
    """Return a sequential calendar month index, for month differences and window frames."""
    return F.year(to_calendar_date(ts)) * 12 + F.month(to_calendar_date(ts)) - 1


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates from ``start`` to ``end`` inclusive. Both must be month start dates."""
    offsets = F.sequence(F.lit(0), month_index(end) - month_index(start))
    return F.transform(offsets, lambda offset: F.add_months(start, offset))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def is_in_months(ts: str, months: Collection[date | None]) -> Column:
    """Check whether ``ts`` falls in one of ``months``, given as month start dates. ``None`` matches null timestamps.

    Spark does not push ``timestamp_ntz`` filters down to Parquet. To scan only these months, use ``MonthlyOrdersTable``.
    """
    null_match = F.col(ts).isNull() if None in months else F.lit(False)
    month_starts = sorted(month for month in months if month)
    if not month_starts:
        return null_match
    last_day = month_starts[-1].replace(
        day=calendar.monthrange(month_starts[-1].year, month_starts[-1].month)[1]
    )
    start = timestamp_ntz_literal(datetime.combine(month_starts[0], time.min))
    end = timestamp_ntz_literal(datetime.combine(last_day, time.max))
    return null_match | (
        F.col(ts).between(start, end) & month_start(ts).isin(month_starts)
    )
