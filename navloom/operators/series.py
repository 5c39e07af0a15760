"""Operators for daily time series: DataFrames with at most one row per key and ``date``.

Rows per key are bounded by the date range, so windows partitioned by key are safe at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    lag,
    last,
    lead,
    max_by,
    sequence,
    trunc,
    try_divide,
    when,
)

from navloom.functions.numbers import pct_change
from navloom.operators.frames import drop_null_rows


def date_window(key: str | list[str], date: str = "date") -> WindowSpec:
    """Return a window partitioned by key and ordered by date."""
    return Window.partitionBy(key).orderBy(date)


def cumulative_window(key: str | list[str], date: str = "date") -> WindowSpec:
    """Return a date-ordered window from the key's first row through the current row."""
    return date_window(key, date).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def days_since_previous(key: str, date: str = "date") -> Column:
    """Return the number of days since the key's previous row, or null for its first row."""
    return datediff(date, lag(date).over(date_window(key, date)))


def rebase_to_100(key: str, value_col: str) -> Column:
    """Rebase the value to an index that starts at 100 on each key's first row."""
    return (
        try_divide(col(value_col), first(value_col).over(cumulative_window(key))) * 100
    )


def period_end_values(
    series_df: DataFrame, key: str, value_col: str, period: str
) -> DataFrame:
    """Return each key's last non-null value per ``month`` or ``year``, dated at period start."""
    by_period = drop_null_rows(series_df, value_col).groupBy(
        key, trunc("date", period).alias("date")
    )
    return by_period.agg(max_by(value_col, "date").alias(value_col))


def forward_fill_daily(
    series_df: DataFrame,
    key: str | list[str],
    value_col: str,
    date_range: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Resample each key to one row per day, forward-filling its latest value.

    The output runs from the key's first row to its last, or over ``date_range``, which must cover
    both. Rows with a null value only extend the range. Adds ``as_of``, the date on which the value
    was observed, and ``change_pct``, the day-over-day change. Callers filter the result to their
    own calendar.

    Each row is exploded into the days up to the next row, which avoids joining a calendar table.
    """
    row_date, value = col("date"), col(value_col)
    start_date, end_date = date_range or (row_date, row_date)
    window = date_window(key)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    intervals_df = series_df.select(
        "*",
        last(value, ignorenulls=True).over(preceding_window).alias("_previous"),
        F.max(when(value.isNotNull(), row_date))
        .over(cumulative_window(key))
        .alias("_as_of"),
        lag(row_date).over(window).alias("_day_before"),
        lead(row_date).over(window).alias("_day_after"),
    ).withColumns(
        {
            "_from": when(col("_day_before").isNull(), start_date).otherwise(row_date),
            "_until": coalesce(date_sub("_day_after", 1), end_date),
        }
    )
    offsets = sequence(datediff("_from", row_date), datediff("_until", row_date))
    offset = col("_offset")
    previous_value = col("_previous")
    filled_value = when(offset >= 0, coalesce(value, previous_value))
    filled_cols = {
        "date": date_add(row_date, offset).alias("date"),
        value_col: filled_value.alias(value_col),
    }
    return intervals_df.select("*", explode(offsets).alias("_offset")).select(
        *(filled_cols.get(name, name) for name in series_df.columns),
        when(offset >= 0, col("_as_of")).alias("as_of"),
        pct_change(
            filled_value, when(offset == 0, previous_value).otherwise(filled_value)
        ).alias("change_pct"),
    )
