"""String and array column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    length,
    lower,
    octet_length,
    transform,
    translate,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(lowered)


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based positions, preserving order.

    A null ``positions`` removes nothing. Runs in linear time, however many elements are removed.
    """
    kept_indices = array_except(transform(items, lambda _, i: i), positions)
    return when(positions.isNull(), items).otherwise(
        transform(kept_indices, lambda i: items[i])
    )
