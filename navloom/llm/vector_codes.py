"""Product quantisation of embeddings to one byte per subvector (Jégou et al., 2011).

Each vector is scaled to integers and split into equal-length subvectors. Each subvector is encoded
as the index of the nearest centroid in its codebook, found by :mod:`navloom.llm.orchard`. A k-means
iteration is one pass over all vectors, in which each task computes partial sums per centroid. All
arithmetic uses integers, so results are independent of partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, lit, size, when

from navloom.llm.orchard import NearestResult, OrchardIndex
from navloom.llm.vectors import (
    from_matrix,
    max_vector_length,
    is_valid_vector,
    levels,
    to_matrix,
)

MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) by subvector, centroid and dimension, and their ``scale``."""

    entries: np.ndarray
    scale: float

    def encode(self, vector: Column | str = "embedding") -> Column:
        """Return the ``code`` (one byte per subvector) and the squared ``error`` in scaled units.

        The result is null if the vector is null, has a null or non-finite component, or has more
        dimensions than the codebooks. Shorter vectors are zero-padded. Raises if the squared error
        overflows 64 bits.
        """
        n_parts, n_entries, subvector_dim = self.entries.shape
        result_type = "struct<code: binary, error: long>"
        if not n_entries:
            return lit(None).cast(result_type)

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, assignments in self.assign(batches):
                codes = np.column_stack(
                    [nearest.entries for nearest in assignments]
                ).astype(np.uint8)
                distances = np.column_stack(
                    [nearest.distances for nearest in assignments]
                )
                if distances.astype(np.float64).sum(axis=1).max(initial=0) >= 2.0**63:
                    raise OverflowError("The error of a vector overflows 64 bits.")
                errors = distances.astype(np.int64).sum(axis=1)
                fields = pa.array(map(bytes, codes), pa.binary()), pa.array(errors)
                yield pa.StructArray.from_arrays(fields, ["code", "error"])

        is_encodable = is_valid_vector(vector) & (
            size(vector) <= n_parts * subvector_dim
        )
        return when(
            is_encodable,
            arrow_udf(encode_batches, result_type)(
                when(is_encodable, levels(vector, self.scale))
            ),
        )

    def decode(self, code: Column | str = "code") -> Column:
        """Reconstruct a vector from its code, in the original units. A null code gives null.

        Each integer level is dequantised to the midpoint of its quantisation interval.
        """
        n_parts, _, subvector_dim = self.entries.shape
        midpoints = (self.entries + 0.5) / self.scale

        def decode_batch(batch: pa.Array) -> pa.Array:
            codes = np.frombuffer(b"".join(batch.drop_null().to_pylist()), np.uint8)
            subvectors = midpoints[np.arange(n_parts), codes.reshape(-1, n_parts)]
            vectors = subvectors.reshape(-1, n_parts * subvector_dim)
            return from_matrix(vectors, np.asarray(batch.is_valid()))

        return arrow_udf(decode_batch, "array<double>")(code)

    def assign(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[np.ndarray, list[NearestResult]]]:
        """Yield the subvectors and nearest centroids of each quantised batch. Runs on executors."""
        n_parts, _, subvector_dim = self.entries.shape
        indexes = [OrchardIndex(codebook) for codebook in self.entries]
        for batch in batches:
            subvectors = _split_subvectors(batch, n_parts, subvector_dim)
            yield subvectors, [
                index.search(queries)
                for index, queries in zip(indexes, subvectors, strict=True)
            ]


def fit_codebooks(
    vectors: DataFrame,
    *,
    scale: float = 256,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
) -> Codebooks:
    """Fit codebooks on all rows of ``vec_id`` and ``embedding``, quantised as ``floor(scale * x)``.

    Centroids are initialised from the vectors with the smallest ids. Each k-means iteration assigns
    every subvector to its nearest centroid, breaking ties by lowest index, and updates each centroid
    to the floored mean of its subvectors. Centroids of empty clusters are left unchanged.

    Vectors that are null or have a null or non-finite component are skipped. The rest are
    zero-padded to the maximum length, rounded up to a multiple of ``n_parts``. Duplicate rows are
    all counted. Rows that share an id are ordered by vector, and null ids sort last. With fewer than
    ``n_entries`` vectors the codebooks are smaller, and for empty input they are empty. Other
    columns are ignored. Distances are exact at any magnitude, but scaled sums that overflow 64 bits
    raise an error.
    """
    if not 0 < n_entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"A codebook has 1 to {MAX_CODEBOOK_SIZE} entries, so that a byte numbers them."
        )
    valid_vectors = vectors.filter(is_valid_vector("embedding"))
    subvector_dim = max(
        math.ceil(max_vector_length(valid_vectors, "embedding") / n_parts), 1
    )
    quantised = valid_vectors.select(
        "vec_id", levels("embedding", scale).alias("levels")
    )
    seeds = quantised.orderBy(asc_nulls_last("vec_id"), "levels").take(n_entries)
    seeds = pa.array([row.levels for row in seeds], pa.list_(pa.int64()))
    codebooks = Codebooks(_split_subvectors(seeds, n_parts, subvector_dim), scale)
    for _ in range(n_rounds if len(seeds) else 0):
        codebooks = _update_codebooks(codebooks, quantised.select("levels"))
    return codebooks


def _split_subvectors(
    vectors: pa.Array, n_parts: int, subvector_dim: int
) -> np.ndarray:
    """Split vectors into an array of shape ``(n_parts, n_vectors, subvector_dim)``."""
    matrix = to_matrix(vectors, n_parts * subvector_dim)
    return np.ascontiguousarray(
        matrix.reshape(-1, n_parts, subvector_dim).swapaxes(0, 1)
    )


def _update_codebooks(codebooks: Codebooks, quantised: DataFrame) -> Codebooks:
    """Run one k-means iteration. Each task emits at most one row per centroid component."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(codebooks.entries)
        counts = np.zeros_like(codebooks.entries)
        abs_sums = 0.0
        for subvectors, assignments in codebooks.assign(
            batch.column(0) for batch in batches
        ):
            abs_sums += np.abs(subvectors).sum(axis=1, dtype=np.float64)
            if abs_sums.max() >= 2.0**63:
                raise OverflowError(
                    "The sizes of a scaled component add up to over 64 bits."
                )
            for total, count, points, nearest in zip(
                totals, counts, subvectors, assignments, strict=True
            ):
                np.add.at(total, nearest.entries, points)
                count += np.bincount(nearest.entries, minlength=len(count))[:, None]
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": flat_indices,
                "total": totals.flat[flat_indices],
                "n": counts.flat[flat_indices],
            }
        )

    partial_sums = quantised.mapInArrow(
        aggregate_partition, "cell long, total long, n long"
    ).groupBy("cell")
    aggregated = partial_sums.agg(F.sum("total"), F.sum("n")).toArrow()
    flat_indices, totals, counts = (column.to_numpy() for column in aggregated.columns)
    centroids = codebooks.entries.copy()
    centroids.flat[flat_indices] = totals // counts
    return replace(codebooks, entries=centroids)
