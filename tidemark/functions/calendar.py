"""Calendar parts of dates, and the run clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_week(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the year's first Sunday are week 0:
    ``(day of year + 7 - day of week) div 7`` with Sunday = 1. This differs from
    ISO ``weekofyear`` on about half of all days.
    """
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def month_start(d: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """``yyyy-MM`` label of a date's month."""
    return F.date_format(d, "yyyy-MM")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months between the months of two dates (month starts)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("bigint")


def calendar_columns(d: Column) -> dict[str, Column]:
    """year, month, week (Sunday based) and day of month as bigint columns."""
    return {
        "year": F.year(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "week": sunday_week(d),
        "day": F.dayofmonth(d).cast("bigint"),
    }


def today_utc() -> dt.date:
    """Today's date in UTC: the default analysis date."""
    return dt.datetime.now(dt.timezone.utc).date()


def now_utc() -> dt.datetime:
    """The current UTC time: the default run time stamped on loads."""
    return dt.datetime.now(dt.timezone.utc)
