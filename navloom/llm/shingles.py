"""Word shingle sets, their bottom-k sketches, and similarity matching within a bounded tile.

A shingle set is the sorted 64-bit hashes of a text's distinct shingles, so its sketch is a prefix.
Its parity bitmap is a short bitmap in which each shingle flips one bit (Sandes et al., 2020).
Shared shingles flip the same bits, so the Hamming distance between two bitmaps is a lower bound on
the size of the sets' symmetric difference.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from navloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    sorted_distinct,
)
from navloom.llm.texts import TextBuffer, slices, ngram_hashes

Count = TypeVar("Count", np.ndarray, Column)

# Number of inverted lists per matrix multiplication, which bounds memory use per tile.
_LISTS_PER_PRODUCT = 4096

# Minimum bitmap bits per shingle, so that few differences between similar sets cancel out.
_PARITY_BITS = 4

# Number of 64-bit bitmap words compared per batch.
_WORDS_PER_COMPARISON = 2**18

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityRule:
    """The Jaccard threshold for matching two sets, and the sketch prefilter for comparing them.

    The k smallest hashes of a union are a uniform sample of it. At least ``least_hits`` of them
    must be in both sets, which is far enough below the expected count to make false negatives
    negligible.
    """

    similarity: Fraction
    shingle_words: int
    sketch_size: int
    least_hits: int

    @classmethod
    def of(
        cls, similarity: float, shingle_words: int, k: int, miss_rate: float
    ) -> SimilarityRule:
        """Build a rule whose prefilter has a false negative rate of at most ``miss_rate``."""
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        binomial_pmf = (
            math.comb(k, n) * similarity**n * (1 - similarity) ** (k - n)
            for n in range(k)
        )
        min_hits = sum(tail <= miss_rate for tail in accumulate(binomial_pmf))
        if not min_hits:
            raise ValueError(
                f"Sketches of {k} are too small for a similarity of {similarity}."
            )
        return cls(
            Fraction(similarity).limit_denominator(10**6), shingle_words, k, min_hits
        )

    def links(self, intersection_size: Count, union_size: Count) -> Count:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return (
            intersection_size * self.similarity.denominator
            >= union_size * self.similarity.numerator
        )

    def is_promising(self, hits: Count, sample_size: Count) -> Count:
        """Return whether ``hits`` shared hashes out of ``sample_size`` pass the prefilter."""
        return hits * self.sketch_size >= sample_size * self.least_hits


class SetSignatures(NamedTuple):
    """Text-free signatures for a batch of sets, with each set's current component root."""

    sizes: np.ndarray
    sketches: list[np.ndarray]
    parities: list[np.ndarray]
    roots: np.ndarray


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle set, after lowercasing ASCII letters.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    words = TextBuffer([text.lower() for text in texts]).words()
    n_words = words.counts()
    n_padding = shingle_words - 1
    starts = sizes_to_offsets(n_words + n_padding)
    padded_word_hashes = np.zeros(starts[-1], np.uint64)
    padded_word_hashes[concat_ranges(starts[:-1], n_words)] = words.hashes()
    hashes = ngram_hashes(padded_word_hashes, shingle_words).view(np.int64)
    n_shingles = np.maximum(n_words - n_padding, n_words > 0)
    return [
        sorted_distinct(hashes[start : start + n])
        for start, n in zip(starts, n_shingles)
    ]


def shingle_sets_from_column(
    texts: pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Apply :func:`shingle_sets` to a binary column in batches."""
    return [
        shingles
        for batch in slices(texts)
        for shingles in shingle_sets(batch, shingle_words)
    ]


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Return the set's bitmap as 64-bit words, sized to a power of two to allow XOR folding."""
    n_bits = max(1 << (_PARITY_BITS * len(shingles) - 1).bit_length(), 64)
    is_odd = np.bincount(shingles & (n_bits - 1), minlength=n_bits).astype(np.uint8) & 1
    return np.packbits(is_odd).view(np.int64)


def find_candidates(
    left: SetSignatures, right: SetSignatures, rule: SimilarityRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's indices of sets that may match an opposite set in another component."""
    is_candidate, _ = _candidate_pairs(
        left.sizes, left.sketches, right.sizes, right.sketches, rule
    )
    left_idx, right_idx = np.nonzero(
        is_candidate & (left.roots[:, None] != right.roots)
    )
    min_distances = _parity_distances(
        left.parities, left_idx, right.parities, right_idx
    )
    total_sizes = left.sizes[left_idx] + right.sizes[right_idx]
    may_match = rule.links(total_sizes - min_distances, total_sizes + min_distances)
    return sorted_distinct(left_idx[may_match]), sorted_distinct(right_idx[may_match])


def union_similar_sets(
    sets: list[np.ndarray], roots: np.ndarray, rule: SimilarityRule
) -> np.ndarray:
    """Merge matching sets under the earlier set's root, skipping pairs that already share one."""
    roots, k = roots.copy(), rule.sketch_size
    sizes = np.array([len(shingles) for shingles in sets])
    padded_sketches = np.full((len(sets), k), _PADDING)
    for sketch, shingles in zip(padded_sketches, sets):
        sketch[: len(shingles)] = shingles[:k]

    sketches = [shingles[:k] for shingles in sets]
    is_candidate, sample_sizes = _candidate_pairs(
        sizes, sketches, sizes, sketches, rule
    )
    is_candidate = np.triu(is_candidate, 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[i] & (roots != roots[i]))
        if len(candidates):
            hits = _union_sketch_hits(sets[i][:k], padded_sketches[candidates])
            candidates = candidates[
                rule.is_promising(hits, sample_sizes[i, candidates])
            ]
        if len(candidates):
            _, is_shared = _search_sorted(
                sets[i], np.concatenate([sets[j] for j in candidates])
            )
            n_shared = segment_sums(is_shared, sizes_to_offsets(sizes[candidates]))
            matches = candidates[
                rule.links(n_shared, sizes[i] + sizes[candidates] - n_shared)
            ]
            roots[(roots[:, None] == roots[matches]).any(axis=1)] = roots[i]
    return roots


def _candidate_pairs(
    left_sizes: np.ndarray,
    left_sketches: list[np.ndarray],
    right_sizes: np.ndarray,
    right_sketches: list[np.ndarray],
    rule: SimilarityRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of pairs passing the size and overlap filters, and their union sketch sizes."""
    overlaps = _count_sketch_overlaps(left_sketches, right_sketches)
    k = rule.sketch_size
    smaller = np.minimum.outer(left_sizes, right_sizes)
    larger = np.maximum.outer(left_sizes, right_sizes)
    sample_sizes = np.minimum(
        np.minimum(smaller, k) + np.minimum(larger, k) - overlaps, k
    )
    return (
        rule.is_promising(overlaps, sample_sizes) & rule.links(smaller, larger),
        sample_sizes,
    )


def _count_sketch_overlaps(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Count the hashes shared by each pair of sketches, using an inverted index."""
    sketches = left if left is right else left + right
    sketch_ids = offsets_to_segment_ids(
        sizes_to_offsets([len(sketch) for sketch in sketches])
    )
    _, list_ids, lengths = np.unique(
        np.concatenate(sketches), return_inverse=True, return_counts=True
    )
    is_shared = lengths[list_ids] > 1
    sketch_ids = sketch_ids[is_shared]
    list_ids = (np.cumsum(lengths > 1) - 1)[list_ids[is_shared]]
    overlaps = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, list_ids.max(initial=-1) + 1, _LISTS_PER_PRODUCT):
        in_batch = (start <= list_ids) & (list_ids < start + _LISTS_PER_PRODUCT)
        incidence = np.zeros(
            (len(sketches), list_ids[in_batch].max() - start + 1), np.float32
        )
        incidence[sketch_ids[in_batch], list_ids[in_batch] - start] = 1
        overlaps += incidence[: len(left)] @ incidence[-len(right) :].T
    return overlaps.astype(np.int64)


def _parity_distances(
    left: list[np.ndarray],
    left_idx: np.ndarray,
    right: list[np.ndarray],
    right_idx: np.ndarray,
) -> np.ndarray:
    """Return each pair's Hamming distance, folding the longer bitmap to the shorter one's width."""
    widths = np.minimum(
        np.array([*map(len, left)])[left_idx], np.array([*map(len, right)])[right_idx]
    )
    distances = np.zeros(len(left_idx), np.int64)
    for width in sorted_distinct(widths):
        pairs = np.flatnonzero(widths == width)
        left_bits = _fold_parities(left, width)
        right_bits = _fold_parities(right, width)
        for batch in np.array_split(
            pairs, len(pairs) * width // _WORDS_PER_COMPARISON + 1
        ):
            distances[batch] = np.bitwise_count(
                left_bits[left_idx[batch]] ^ right_bits[right_idx[batch]]
            ).sum(axis=1)
    return distances


def _fold_parities(parities: list[np.ndarray], width: int) -> np.ndarray:
    """XOR-fold each bitmap into a row of ``width`` words. Shorter bitmaps get a row of zeros."""
    folded = np.zeros((len(parities), width), np.int64)
    for row, bitmap in zip(folded, parities):
        if len(bitmap) >= width:
            row[:] = np.bitwise_xor.reduce(bitmap.reshape(-1, width))
    return folded.view(np.uint64)


def _union_sketch_hits(sketch: np.ndarray, padded_sketches: np.ndarray) -> np.ndarray:
    """For each padded sketch, count shared hashes in the bottom k of its union with ``sketch``."""
    k = padded_sketches.shape[1]
    n_below, in_both = _search_sorted(sketch, padded_sketches)
    rank_in_union = n_below + np.arange(k) - (in_both.cumsum(axis=1) - in_both)
    return (in_both & (rank_in_union < k)).sum(axis=1)


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's left insertion index in ``sorted_array`` and whether it is present."""
    indices = sorted_array.searchsorted(values)
    return indices, sorted_array.take(indices, mode="clip") == values
