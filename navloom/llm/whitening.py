"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Spark makes two passes over the vectors, one for their sums and one for their centred products. The
size of the collected covariance matrix depends only on the dimensionality, not the row count, and
:mod:`navloom.llm.feast` finds its eigenpairs. Whitening is then one matrix multiplication per
batch, with no shuffle.

Products need twice the precision of their factors, so one huge vector or dimension can cause all
other components to be lost to rounding error. In that case, an extra pass recomputes the covariance
in the remaining subspace to recover their precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, concat, lit, posexplode

from navloom.llm.feast import leading_eigenpairs, normalise_signs
from navloom.llm.vectors import from_matrix, is_valid_vector, to_matrix

# One covariance pass resolves variances to ten digits, down to this fraction of the largest.
_RESOLUTION_RTOL = 1e-6

# A standard deviation below this fraction of the total is rounding noise from other components.
_NOISE_RTOL = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform.

    Attributes:
        n: The number of training vectors.
        sums: Their per-dimension sums, which are exact for integers.
        components: Unit eigenvectors of their covariance as columns, by descending eigenvalue.
        variances: The corresponding eigenvalues.
        total_variance: The trace of the covariance.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vector: Column | str = "embedding") -> Column:
        """Whiten the vector, returning null if it is null or has a null or non-finite component.

        Shorter vectors are zero-padded. Extra dimensions are dropped, since they had no variance
        in the training data.
        """
        mean = self.sums / max(self.n, 1)
        projection = self.components / np.sqrt(self.variances)

        def whiten_batch(batch: pa.Array) -> pa.Array:
            matrix = to_matrix(batch, len(mean))
            is_valid = np.isfinite(matrix).all(axis=1) & np.asarray(batch.is_valid())
            return from_matrix(
                (matrix[is_valid, : len(mean)] - mean) @ projection, is_valid
            )

        return arrow_udf(whiten_batch, "array<double>")(vector)

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        This measures rounding error on the training vectors, and drift on new data.
        """
        identity = np.eye(len(self.variances))
        whitened = vectors.filter(is_valid_vector(column)).select(self.apply(column))
        whitened_cov = covariance(whitened, np.zeros(len(identity)))
        return float(np.abs(whitened_cov - identity).max(initial=0))


def fit_whitening(
    vectors: DataFrame, column: str = "embedding", *, n_components: int = 32
) -> Whitening:
    """Fit a whitening transform, skipping null vectors and those with null or non-finite entries.

    Uses the population covariance (divisor n). Duplicate rows are all counted, and shorter vectors
    are zero-padded. Zero-variance directions cannot be whitened, so there may be fewer than
    ``n_components`` components, and none if the input is empty or all vectors are identical. A
    standard deviation below 1e-11 of the total is rounding noise and is treated as zero. Repeated
    eigenvalues get an arbitrary orthonormal basis of their eigenspace. Other columns are ignored.
    """
    valid_vectors = vectors.filter(is_valid_vector(column)).select(
        col(column).alias("vector")
    )
    # Prepend a 1 so that the first sum is the row count.
    augmented = concat(array(lit(1)), "vector")
    exploded = valid_vectors.select(posexplode(augmented).alias("dimension", "x"))
    totals = exploded.groupBy("dimension").agg(F.sum("x").alias("total")).toArrow()
    totals = totals.sort_by("dimension")["total"].to_numpy()
    n, sums = int(totals[:1].sum()), totals[1:]

    mean = sums / max(n, 1)
    cov_matrix = covariance(valid_vectors, mean)
    total_variance = float(np.trace(cov_matrix))
    # A standard deviation below one ULP of the mean is just rounding error on identical vectors.
    noise_floor = max(
        np.spacing(np.linalg.norm(mean)) ** 2, _NOISE_RTOL**2 * total_variance
    )
    projected_cov_fn = partial(covariance, valid_vectors, mean)
    variances, components = principal_components(
        cov_matrix, projected_cov_fn, min(n_components, n - 1), noise_floor
    )
    return Whitening(n, sums, components, variances, total_variance)


def principal_components(
    cov_matrix: np.ndarray,
    projected_cov_fn: Callable[[np.ndarray], np.ndarray],
    n_components: int,
    noise_floor: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues above ``noise_floor`` and their eigenvectors as columns.

    ``projected_cov_fn`` recomputes the covariance along the given axes. It is called only if some
    requested eigenvalues are too small to resolve from ``cov_matrix``, and receives a basis of the
    orthogonal complement of the components found so far.
    """
    axes = np.eye(len(cov_matrix))
    variances = np.zeros(0)
    components = np.zeros((len(cov_matrix), 0))
    while (n_remaining := min(n_components - len(variances), axes.shape[1])) > 0:
        eigenvalues, eigenvectors = leading_eigenpairs(
            projected_cov_fn(axes) if len(variances) else cov_matrix, n_remaining
        )
        is_resolved = eigenvalues > max(
            noise_floor, _RESOLUTION_RTOL * eigenvalues.max(initial=0)
        )
        if not is_resolved.any():
            break
        variances = np.append(variances, eigenvalues[is_resolved])
        eigenvectors = eigenvectors[:, is_resolved]
        components = np.hstack([components, normalise_signs(axes @ eigenvectors)])
        axes = (
            axes @ np.linalg.qr(eigenvectors, mode="complete").Q[:, is_resolved.sum() :]
        )
    return variances, components


def covariance(
    vectors: DataFrame, centre: np.ndarray, axes: np.ndarray | None = None
) -> np.ndarray:
    """Compute the population covariance of a single-column DataFrame, given an approximate mean.

    Vectors are shifted by ``centre`` before multiplication, so a large mean causes no precision
    loss. A column of ones yields the row count and the residual mean, which is then removed.
    If ``axes`` is given, the vectors are first projected onto its columns.
    """
    n_dims = len(centre) if axes is None else axes.shape[1]

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            centred = to_matrix(batch.column(0), len(centre)) - centre
            coordinates = centred if axes is None else centred @ axes
            augmented = np.column_stack([np.ones(len(centred)), coordinates])
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.flat[flat_indices]}
        )

    partial_sums = vectors.mapInArrow(compute_partial_gram, "cell long, product double")
    totals = partial_sums.groupBy("cell").agg(F.sum("product").alias("total")).toArrow()
    upper = np.zeros((n_dims + 1, n_dims + 1))
    upper.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    moments = (upper + np.triu(upper, 1).T) / max(upper[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
