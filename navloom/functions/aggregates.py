"""General-purpose aggregate expressions for use in ``agg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    floor,
    hll_sketch_agg,
    lit,
    stddev_samp,
    when,
)

# HyperLogLog precision: 2 ** 14 registers give a standard error of about 0.8 percent.
SKETCH_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null strings or integers."""
    return hll_sketch_agg(value, SKETCH_PRECISION)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0.0))


def largest_share_pct(value: Column) -> Column:
    """Return the maximum value as a percentage of the total. Values must be positive."""
    return F.max(value) / F.sum(value) * 100


def concentration_index(value: Column) -> Column:
    """Compute the Herfindahl-Hirschman index (HHI) of positive values.

    This is the sum of squared percentage shares, with a maximum of 10,000.
    """
    return F.sum(value * value) / (F.sum(value) * F.sum(value)) * 100**2


def has_distinct_values(value: Column) -> Column:
    """Check whether the group has at least two distinct values.

    Variance is unreliable for this check: merging partial aggregates introduces floating-point
    error even on a constant column.
    """
    return F.min(value) < F.max(value)


def deviation(value: Column) -> Column:
    """Compute the sample standard deviation.

    The result is exactly zero for a constant column and null for fewer than two values.
    """
    return when(has_distinct_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def quantile_position(n_values: Column, probability: float) -> Column:
    """Return the zero-based, fractional index of a quantile in the sorted values."""
    return (n_values - 1) * probability


def ranked_quantile(
    value: Column, n_below: Column, n_values: Column, probability: float
) -> Column:
    """Compute an exact, linearly interpolated quantile from precomputed ranks.

    ``n_below`` is the number of values in the group strictly below the row's value, and
    ``n_values`` is the total count. The input only needs the values on either side of the quantile.
    """
    position = quantile_position(n_values, probability)
    low = F.max(when(n_below <= floor(position), value))
    high = F.max(when(n_below <= ceil(position), value))
    return low + (high - low) * F.max(position - floor(position))
