"""Leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

Integrating the resolvent ``inverse(z I - V)`` around a circle gives the projector onto the
eigenvectors whose eigenvalues lie inside it. Quadrature reduces this to a few complex linear solves,
and Rayleigh-Ritz extracts the eigenpairs from a block of projected vectors. Inertia counts give the
number of eigenvalues in an interval up front. They are used to choose split points, size the block
and verify that no eigenvalue is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Eigenvalues below roughly this fraction of the matrix norm are rounding noise and are skipped.
NOISE_FLOOR = 1e-11

# Intervals containing more eigenvalues than this are split in two.
EIGENVALUES_PER_INTERVAL = 8

# Eigenvalues clustered within this relative width stay in one interval, regardless of their count.
_CLUSTER_WIDTH = 1e-3

# With this many nodes on the half circle, each pass damps components beyond twice the radius by 2**16.
_QUADRATURE_NODES = 8
_GUARD_RADII = 2

_RESIDUAL_TOLERANCE = 1e-13
_MIN_PASSES, _MAX_PASSES = 4, 20


class Inertia:
    """Count the eigenvalues of a symmetric matrix that lie above given shifts.

    By Sylvester's law of inertia, the count equals the number of positive pivots of the shifted
    matrix. The matrix is tridiagonalised once, after which each shift takes linear time.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        work = np.array(matrix, np.float64)
        for column in range(len(work) - 2):
            below = slice(column + 1, None)
            reflector = work[below, column].copy()
            reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
            if norm := np.linalg.norm(reflector):
                reflector /= norm
                work[below, column:] -= 2 * np.outer(
                    reflector, reflector @ work[below, column:]
                )
                work[column:, below] -= 2 * np.outer(
                    work[column:, below] @ reflector, reflector
                )
        self._diagonal = np.diag(work)
        self._couplings = np.append(0, np.diag(work, -1)) ** 2

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues above each shift."""
        counts = np.zeros(len(shifts), np.int64)
        pivots = np.ones(len(shifts))
        min_pivot = np.finfo(np.float64).tiny * max(self._couplings.max(), 1)
        for diag, off_diag_sq in zip(self._diagonal, self._couplings):
            pivots = diag - shifts - off_diag_sq / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots > 0
        return counts

    def between(self, low: float, high: float) -> int:
        """Return the number of eigenvalues in ``(low, high]``."""
        n_above_low, n_above_high = self.above(np.array([low, high]))
        return int(n_above_low - n_above_high)

    def gap(self, low: float, high: float) -> float:
        """Return a point near the interval's midpoint that is well separated from all eigenvalues."""
        edges = np.linspace(low, high, 2 * self.between(low, high) + 2)
        gap_centres = ((edges[1:] + edges[:-1]) / 2)[np.diff(self.above(edges)) == 0]
        return gap_centres[np.abs(gap_centres - (low + high) / 2).argmin()]


def leading_eigenpairs(
    covariance: np.ndarray, n_components: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues in descending order and their unit eigenvectors as columns.

    Returns fewer than ``n_components`` pairs if the matrix has a lower rank. The largest-magnitude
    entry of each eigenvector is positive.
    """
    values = np.zeros(0)
    vectors = np.zeros((len(covariance), 0))
    norm = np.linalg.norm(covariance)
    if not norm:
        return values, vectors
    matrix = covariance / norm
    rng = np.random.default_rng(seed)
    inertia = Inertia(matrix)
    for low, high in _split_spectrum(
        inertia, inertia.gap(NOISE_FLOOR, 2 * NOISE_FLOOR), 2.0
    ):
        if len(values) >= n_components:
            break
        eigvals, eigvecs = _eigenpairs_between(matrix, inertia, low, high, rng)
        values = np.append(values, eigvals[::-1])
        vectors = np.hstack([vectors, eigvecs[:, ::-1]])
    return norm * values[:n_components], normalise_signs(vectors[:, :n_components])


def normalise_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip column signs so that the largest-magnitude entry of each column is positive."""
    return vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    )


def project(
    matrix: np.ndarray, low: float, high: float, block: np.ndarray
) -> np.ndarray:
    """Approximate the projection of the block's columns onto an interval's eigenspace.

    Applies the trapezoidal rule on the circle through the interval's endpoints. The matrix is real,
    so the lower half of the circle contributes the complex conjugate of the upper half.
    """
    centre = (low + high) / 2
    radius = (high - low) / 2
    identity = np.eye(len(matrix))
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(_QUADRATURE_NODES) + 0.5) / _QUADRATURE_NODES
    )
    terms = (
        z * np.linalg.solve((centre + z) * identity - matrix, block)
        for z in node_offsets
    )
    return sum(terms).real / _QUADRATURE_NODES


def _split_spectrum(
    inertia: Inertia, low: float, high: float
) -> Iterator[tuple[float, float]]:
    """Yield intervals covering all eigenvalues in the range, a few per interval, highest first."""
    count = inertia.between(low, high)
    width = high - low
    if count > EIGENVALUES_PER_INTERVAL and width > _CLUSTER_WIDTH * high:
        split_point = inertia.gap(low + width / 4, high - width / 4)
        yield from _split_spectrum(inertia, split_point, high)
        yield from _split_spectrum(inertia, low, split_point)
    elif count:
        yield low, high


def _eigenpairs_between(
    matrix: np.ndarray,
    inertia: Inertia,
    low: float,
    high: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenpairs in the interval in ascending order. The matrix must have unit norm."""
    n_expected = inertia.between(low, high)
    margin = (_GUARD_RADII - 1) * (high - low) / 2
    # Size the block to include neighbouring eigenvalues, which the quadrature damps only weakly.
    block = rng.normal(size=(len(matrix), inertia.between(low - margin, high + margin)))
    for n_passes in range(1, _MAX_PASSES + 1):
        basis = np.linalg.qr(project(matrix, low, high, block)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ rotation
        residuals = np.linalg.norm(matrix @ block - block * values, axis=0)
        converged = (
            (low < values) & (values <= high) & (residuals <= _RESIDUAL_TOLERANCE)
        )
        if n_passes >= _MIN_PASSES and converged.sum() == n_expected:
            return values[converged], block[:, converged]
    raise np.linalg.LinAlgError(
        f"An interval has {n_expected} eigenvalues; found {converged.sum()}."
    )
