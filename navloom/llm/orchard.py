"""Exact nearest-neighbour search in a codebook, using Orchard's algorithm (1991).

Each entry stores a list of all entries sorted by distance. A search starts from an initial guess
and scans its list. On finding a closer entry it switches to that entry's list, skipping entries it
has already visited. It stops at the first entry more than twice the current distance from the best
one: by the triangle inequality, neither that entry nor any later one can be as close to the point.

A search therefore never computes a distance above three times its initial one. This bound tells in
advance which points are safe in int64; the few others use arbitrary-precision integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class NearestResult(NamedTuple):
    """Each point's nearest entry, its squared distance, and the number of entries evaluated."""

    entries: np.ndarray
    distances: np.ndarray
    n_measured: np.ndarray


class OrchardIndex:
    """A codebook of integer entries with sorted neighbour lists. All distances are squared."""

    def __init__(self, entries: np.ndarray) -> None:
        self._entries = entries
        dtype = (
            np.int64
            if _fits_int64(np.ptp(entries, axis=0, keepdims=True)).all()
            else object
        )
        pairwise_distances = np.stack(
            [_squared_norms((entries - entry).astype(dtype)) for entry in entries]
        )
        self._neighbours = pairwise_distances.argsort(axis=1, kind="stable")
        self._reaches = np.take_along_axis(pairwise_distances, self._neighbours, axis=1)
        self._axis = np.ptp(entries, axis=0).argmax()
        self._along_axis = entries[:, self._axis].argsort(kind="stable")

    def search(self, points: np.ndarray) -> NearestResult:
        """Find the nearest entry for a batch of integer points. Ties go to the lowest index."""
        guesses = self._guess(points)
        is_int64_safe = _fits_int64(points - self._entries[guesses])
        if is_int64_safe.all():
            return self._walk(points, guesses)
        int64_result = self._walk(points[is_int64_safe], guesses[is_int64_safe])
        bigint_result = self._walk(
            points[~is_int64_safe].astype(object), guesses[~is_int64_safe]
        )
        inverse_order = (~is_int64_safe).argsort(kind="stable").argsort()
        return NearestResult(
            *(
                np.concatenate(pair)[inverse_order]
                for pair in zip(int64_result, bigint_result, strict=True)
            )
        )

    def _walk(self, points: np.ndarray, best: np.ndarray) -> NearestResult:
        """Refine ``best`` in place by scanning neighbour lists, using the dtype of ``points``."""
        distances = _squared_norms(points - self._entries[best])
        active = np.arange(len(points))
        cursors = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self._entries)), bool)
        visited[active, best] = True
        while len(active):
            candidates = self._neighbours[best[active], cursors[active]]
            cursors[active] += 1
            is_new = ~visited[active, candidates]
            rows = active[is_new]
            candidates = candidates[is_new]
            visited[rows, candidates] = True
            new_distances = _squared_norms(
                points.take(rows, 0) - self._entries.take(candidates, 0)
            )
            is_better = new_distances < distances[rows] + (candidates < best[rows])
            improved = rows[is_better]
            best[improved], distances[improved], cursors[improved] = (
                candidates[is_better],
                new_distances[is_better],
                0,
            )
            active = active[cursors[active] < len(self._entries)]
            # The bound is inclusive because an entry at exactly twice the distance can still tie.
            in_range = (
                self._reaches[best[active], cursors[active]] <= 4 * distances[active]
            )
            active = active[in_range]
        return NearestResult(best, distances, visited.sum(axis=1))

    def _guess(self, points: np.ndarray) -> np.ndarray:
        """Return the entry adjacent to each point along the codebook's widest axis."""
        positions = self._entries[self._along_axis, self._axis].searchsorted(
            points[:, self._axis]
        )
        return self._along_axis.take(positions, mode="clip")


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _fits_int64(deltas: np.ndarray) -> np.ndarray:
    """Check whether ``(3 * norm) ** 2`` fits in int64 for each row, with a margin for rounding."""
    return 9 * _squared_norms(deltas.astype(np.float64)) < 2.0**62
