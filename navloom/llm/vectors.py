"""Shared embedding utilities: validation, integer quantisation and dense matrix conversion."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    concat,
    floor,
    format_string,
    greatest,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from navloom.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    offsets_to_segment_ids,
    concat_ranges,
)

# Below this magnitude, the difference of two quantised values still fits in 64 bits.
_QUANTISATION_LIMIT = 2.0**62


def is_valid_vector(vector: Column | str) -> Column:
    """Check that the vector is non-null and all its components are non-null and finite."""
    # array_contains returns null if it finds no match but a null element, and NaN sorts highest.
    # Unlike higher-order functions with a lambda, these functions support code generation.
    is_bounded_below = array_contains(vector, -math.inf).eqNullSafe(False)
    return is_bounded_below & coalesce(array_max(vector) < math.inf, lit(True))


def levels(vector: Column | str, scale: float) -> Column:
    """Quantise each component of a valid vector to ``floor(scale * x)``. Raises on overflow."""
    max_abs = greatest(array_max(vector), -array_min(vector), lit(0.0)).cast("double")
    overflow_error = raise_error(
        format_string("A component of size %s overflows when scaled.", max_abs)
    )
    quantised = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(max_abs * scale < _QUANTISATION_LIMIT, quantised).otherwise(
        overflow_error
    )


def max_vector_length(vectors: DataFrame, column: str) -> int:
    """Return the number of components in the longest vector, or zero if there are no vectors."""
    return vectors.agg(F.max(array_size(column))).first()[0] or 0


def pad_vector(vector: Column, width: int) -> Column:
    """Right-pad the vector with zeros to ``width`` components."""
    return concat(vector, array_repeat(lit(0), width - size(vector)))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert vectors to the rows of a dense matrix, zero-padding the shorter ones."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    shape = len(lengths), lengths.max(initial=min_width)
    if len(values) == math.prod(shape):
        return values.reshape(shape)
    matrix = np.zeros(shape, values.dtype)
    matrix[offsets_to_segment_ids(offsets), concat_ranges(0, lengths)] = values
    return matrix


def from_matrix(matrix: np.ndarray, is_valid: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, inserting nulls where ``is_valid`` is false."""
    offsets = pa.array(sizes_to_offsets(is_valid) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~is_valid))
