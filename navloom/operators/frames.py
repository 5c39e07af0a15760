"""General-purpose DataFrame helpers."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, raise_error, when
from pyspark.sql.types import DataType, DoubleType, StringType

# SQL templates, by data type, that replace a column's missing values with null.
NULLIFY_MISSING_SQL = {
    StringType(): "CASE WHEN {0} <> '' THEN {0} END AS {0}",
    DoubleType(): "CASE WHEN abs({0}) < double('inf') THEN {0} END AS {0}",
}


def columns_of_type(frame: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of the given type, such as ``NumericType``."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, data_type)
    ]


def nullify_missing(frame: DataFrame) -> DataFrame:
    """Replace empty strings, NaN and infinity with null."""
    return frame.selectExpr(
        *(
            NULLIFY_MISSING_SQL.get(field.dataType, "{0}").format(f"`{field.name}`")
            for field in frame.schema
        )
    )


def drop_null_rows(frame: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    for name in columns:
        frame = frame.filter(col(name).isNotNull())
    return frame


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return functools.reduce(lambda acc, frame: acc.unionByName(frame), frames)


def union_with_label(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, adding each row's source name as a leading ``label_col`` column."""
    return union_all(
        frame.select(lit(name).alias(label_col), "*") for name, frame in frames.items()
    )


def row_counts(
    frames: Mapping[str, DataFrame], label_col: str, count_col: str = "n_rows"
) -> DataFrame:
    """Return the name and row count of each DataFrame, including empty ones."""
    row_count = count("*").alias(count_col)
    return union_with_label(
        {name: frame.agg(row_count) for name, frame in frames.items()}, label_col
    )


def value_counts(
    frame: DataFrame, columns: Sequence[str], output_cols: tuple[str, str, str]
) -> DataFrame:
    """Count the occurrences of each non-null value in several columns in one pass.

    ``output_cols`` names the result's columns: the source column, the value and its count.
    """
    name_col, value_col, count_col = output_cols
    unpivoted = drop_null_rows(
        frame.unpivot([], list(columns), name_col, value_col), value_col
    )
    return unpivoted.groupBy(name_col, value_col).agg(count("*").alias(count_col))


def pivot(
    frame: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Pivot to one row per ``index_col`` value and one column for each of ``pivot_values``.

    Multiple values in one cell are averaged, or fail the query if ``strict`` is set.
    """

    def aggregate_cell(name: str) -> Column:
        values = when(col(pivot_col) == name, col(value_col))
        if not strict:
            return avg(values)
        duplicate_error = raise_error(
            f"{name} has more than one {value_col} for a {index_col}"
        )
        return when(count(values) > 1, duplicate_error).otherwise(F.max(values))

    return frame.groupBy(index_col).agg(
        *(aggregate_cell(name).alias(name) for name in pivot_values)
    )
