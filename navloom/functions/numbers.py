"""Validation, rounding and binning expressions for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, try_divide, when

DECIMAL_LIMIT = 1e12


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def is_positive(value: Column) -> Column:
    """Check that the value is finite and positive, in a form that supports Parquet pushdown."""
    return value.isNotNull() & (value > 0) & (value < math.inf)


def pct_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return (try_divide(value, base) - 1) * 100


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even, matching NumPy: scale, round to the nearest integer, then scale back.

    Adding 0.0 normalises negative zero.
    """
    scale = 10**places
    return rint(value * scale) / scale + 0.0


def round_ratio_half_even(
    numerator: Column, denominator: Column, places: int
) -> Column:
    """Round a ratio of integers half to even. Scaling before dividing preserves exact ties."""
    scale = 10**places
    return rint(try_divide(numerator.cast("double") * scale, denominator)) / scale


def as_decimal(value: Column) -> Column:
    """Cast the value to the decimal it prints as, so that sums are independent of row order.

    Values that could overflow become zero and are handled by :func:`decimal_overflow_value`.
    """
    return (value - decimal_overflow_value(value)).cast("decimal(38, 16)")


def decimal_overflow_value(value: Column) -> Column:
    """Return the value if it is large enough to risk overflowing a decimal sum, otherwise zero."""
    return when(F.abs(value) < DECIMAL_LIMIT, 0.0).otherwise(value)


def label_bins(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value, or null if out of range."""
    bin_conditions = [(value > low) & (value <= high) for low, high in pairwise(edges)]
    return coalesce(*(when(*case) for case in zip(bin_conditions, labels, strict=True)))
