"""Date arithmetic. The trading calendar is Monday to Friday and ignores holidays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    date_format,
    date_sub,
    datediff,
    floor,
    greatest,
    lit,
    month,
    size,
    trunc,
    unix_date,
    weekday,
    year,
    zip_with,
)

FRIDAY = 4


def is_weekday(day: Column | str) -> Column:
    """Check whether the date falls on Monday to Friday."""
    return weekday(day) <= FRIDAY


def latest_weekday(day: Column | str) -> Column:
    """Roll weekend dates back to the preceding Friday, leaving weekdays unchanged."""
    return date_sub(day, greatest(weekday(day) - FRIDAY, lit(0)))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, weekday(day))


def weekday_number(day: Column | str) -> Column:
    """Return a sequential business-day index that increases by one per weekday."""
    return floor(unix_date(week_start(day)) / 7) * 5 + weekday(day)


def month_start(day: Column | str) -> Column:
    """Truncate the date to the first of the month, a cheaper grouping key than the month label."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index that increases by one per calendar month."""
    return year(day) * 12 + month(day)


def max_gap_days(dates: Column) -> Column:
    """Return the largest gap in days between consecutive dates in a sorted array.

    The result is zero for arrays with fewer than two dates.
    """
    next_dates = F.slice(dates, 2, size(dates))
    gaps = zip_with(next_dates, dates, lambda next_day, day: datediff(next_day, day))
    return coalesce(array_max(gaps), lit(0))
