"""Helpers for building small DataFrames and Arrow tables in tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from navloom.sources.datasets import NAV, TRANSACTIONS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from mappings or positional rows. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession,
    columns: Mapping[str, str] | str,
    rows: Iterable[Mapping | Sequence],
) -> DataFrame:
    """Build a DataFrame from rows. ``columns`` may be a DDL string like ``"key string, n int"``."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(","))
    return spark.createDataFrame(make_arrow_table(columns, rows))


def january(day: int) -> date:
    """Return the given day of January 2024, which starts on a Monday."""
    return date(2024, 1, 1) + timedelta(day - 1)


def weekdays(n_days: int, start: date = date(2024, 1, 1)) -> list[date]:
    """Return the first ``n_days`` weekdays on or after ``start``."""
    days = (start + timedelta(offset) for offset in count())
    return list(islice((day for day in days if day.weekday() < 5), n_days))


def nav_from_returns(
    spark: SparkSession, returns: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build a cleaned NAV history by compounding each fund's percent returns from a base of 100."""
    rows = []
    for code, daily_returns in returns.items():
        price = 100.0
        for day, return_pct in zip(
            weekdays(len(daily_returns) + 1), [None, *daily_returns], strict=True
        ):
            price *= 1 + (return_pct or 0) / 100
            rows.append((code, day, price, return_pct))
    return make_df(spark, NAV.columns, rows)


def transactions(spark: SparkSession, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    """Build a transactions DataFrame. Rows start with investor, date, fund, type and amount."""
    return make_df(spark, TRANSACTIONS.columns, rows)
