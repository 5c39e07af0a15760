"""Top-k selection, and exact ranking that avoids shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, log2, when

from navloom.operators.frames import drop_null_rows
from navloom.operators.joins import lookup
from navloom.scratch import materialize

# Log-scale bands per power of two. A coarse band is 0.07% wide; a fine band is a millionth of that.
COARSE_BANDS = 2**10
FINE_BANDS = 2**30

# Offset that makes log2 of every positive double greater than zero.
_EXPONENT_BIAS = 1076


def sort_result(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a DataFrame without recomputing its expensive final stage.

    A global sort runs that stage twice, first to sample range boundaries. Inserting a shuffle
    before the sort makes it run only once.
    """
    return df.hint("rebalance").orderBy(*order_by)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the first ``k`` rows in the given order, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit both before and after the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def log_band(value: Column, bands: int = COARSE_BANDS) -> Column:
    """Bucket a value on a log scale, returning a monotonically non-decreasing band number.

    Band boundaries are fixed, so they need no pass over the data and are stable across task retries.
    """
    magnitude = floor((log2(F.abs(value)) + _EXPONENT_BIAS) * bands)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def count_before(count_col: str, keys: Sequence[str], order_col: str) -> Column:
    """Return the running sum of ``count_col`` within each group, excluding the current row."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(count_col).over(preceding_window), lit(0))


def number_rows(
    stored_df: DataFrame, keys: Sequence[str], output_col: str, *, reused: bool = False
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``block`` and then ``row_id``.

    A block is the file split read by one task, and its row IDs are consecutive. The window runs
    over block sizes only. The input is scanned twice, so row IDs must be deterministic.
    Set ``reused`` to materialize the block offsets when the result is read more than once.
    """
    block_stats_df = stored_df.groupBy(*keys, "block").agg(
        F.min("row_id").alias("_first_id"), count("*").alias("_n")
    )
    offset = count_before("_n", keys, "block") - col("_first_id") + 1
    offsets_df = block_stats_df.select(*keys, "block", offset.alias("_shift"))
    joined_df = lookup(
        stored_df, materialize(offsets_df) if reused else offsets_df, [*keys, "block"]
    )
    return joined_df.withColumn(output_col, col("row_id") + col("_shift")).drop(
        "_shift"
    )


def accumulate_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, bands: int = COARSE_BANDS
) -> DataFrame:
    """Add the cumulative count ``n_below`` and group size ``n_total`` to a table of value counts.

    ``counts_df`` holds each group's distinct values and their counts in ``n_equal``. The prefix
    sum uses two windows: one over a group's band totals and one over the values within a band.
    """
    banded_df = counts_df.withColumn("_band", log_band(col(value_col), bands))
    band_totals_df = banded_df.groupBy(*keys, "_band").agg(F.sum("n_equal").alias("_n"))
    offsets_df = band_totals_df.select(
        *keys,
        "_band",
        count_before("_n", keys, "_band").alias("_before_band"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("n_total"),
    )
    n_below = col("_before_band") + count_before("n_equal", [*keys, "_band"], value_col)
    return banded_df.join(offsets_df, [*keys, "_band"]).select(
        *counts_df.columns, n_below.alias("n_below"), "n_total"
    )


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with row counts ``n_equal``, ``n_below`` and ``n_total``.

    Rows with a null key or value are not counted.
    """
    non_null_df = drop_null_rows(df, *keys, value_col)
    counts_df = non_null_df.groupBy(*keys, value_col).agg(count("*").alias("n_equal"))
    return accumulate_counts(counts_df, keys, value_col)


def with_rank_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the counts from :func:`ranked_values` to every row. The input is scanned twice."""
    return lookup(df, ranked_values(df, keys, value_col), [*keys, value_col], "left")


def n_above() -> Column:
    """Count the group's rows with a greater value. Requires :func:`with_rank_counts` columns."""
    return col("n_total") - col("n_below") - col("n_equal")


def percentile_rank(ascending: bool = True) -> Column:
    """Divide the tie-averaged rank by the group size. Requires :func:`with_rank_counts` columns."""
    n_preceding = col("n_below") if ascending else n_above()
    return (n_preceding + (col("n_equal") + 1) / 2) / col("n_total")
