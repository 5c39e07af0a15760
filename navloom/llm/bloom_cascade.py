"""Exact membership tests without a join, using a Bloom filter cascade (Larisch et al., 2017).

The first level encodes the member keys. The second encodes the first level's false positives from
a known universe, the third encodes the members that pass the second, and so on until a level has
no false positives. The first level that rejects a key determines whether it is a member.
Both building and probing use Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    conv,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from navloom.errors import ConfigurationError
from navloom.scratch import materialize

# The filters are serialised with every task, so cap their total size. Each member key needs about
# two bytes, plus one for each factor of 50 in the ratio of universe size to member count.
MAX_CASCADE_BYTES = 64 * 2**20


class CascadeTooLargeError(ConfigurationError):
    """Raised when a cascade would be too large to serialise with each task."""


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level: a bit array and its hash function parameters."""

    bits: bytes
    n_hashes: int
    seed: int

    def may_contain(self, key: Column) -> Column:
        """Return true for every encoded key, with occasional false positives."""

        def is_bit_set(hash_index: Column) -> Column:
            bit_index = _bit_index(key, hash_index, self.seed, 8 * len(self.bits))
            byte = substring(
                lit(self.bits), shiftright(bit_index, 3).cast("int") + 1, 1
            )
            return (
                getbit(
                    conv(F.hex(byte), 16, 10).cast("int"), (bit_index % 8).cast("int")
                )
                == 1
            )

        return forall(_hash_indices(self.n_hashes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters whose levels alternately encode member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. Exact for members and for keys in the universe."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.may_contain(key), is_member).otherwise(
                depth % 2 == 1
            )
        return key.isNotNull() & is_member


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    *,
    universe_size: int = 0,
    error_rate: float = 2**-8,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade from the ``key`` columns of the members and of all keys to be probed.

    Null keys are never members, and duplicates count once. The universe is scanned once, and only
    keys that pass the first level are shuffled. If ``universe_size`` gives an upper bound, that
    level's error rate is lowered so that its false positives roughly number no more than the members.
    Raises :class:`CascadeTooLargeError` before collecting a level that would exceed ``max_bytes``.
    """
    key = col("key")
    levels: list[BloomFilter] = []

    def add_level(keys: DataFrame, n_keys: int, fp_rate: float) -> Column:
        n_hashes = max(1, math.ceil(-math.log2(fp_rate)))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * n_words + sum(len(level.bits) for level in levels) > max_bytes:
            raise CascadeTooLargeError(
                f"The cascade needs over {max_bytes} bytes; split the list."
            )
        levels.append(_build_bloom_filter(keys, n_words, n_hashes, seed=len(levels)))
        return levels[-1].may_contain(key)

    members = (
        members.filter(key.isNotNull())
        .select(key, lit(True).alias("listed"))
        .distinct()
    )
    n_members = members.count()
    if not n_members:
        return BloomCascade(())
    is_candidate = add_level(
        members, n_members, min(error_rate, n_members / max(universe_size, 1))
    )
    candidates = universe.filter(key.isNotNull() & is_candidate).select(
        key, lit(False).alias("listed")
    )
    unresolved = (
        members.union(candidates).groupBy(key).agg(bool_or("listed").alias("listed"))
    )
    while True:
        unresolved = materialize(unresolved)
        false_positives = unresolved.filter(col("listed") == (len(levels) % 2 == 0))
        n_false_positives = false_positives.count()
        if not n_false_positives:
            return BloomCascade(tuple(levels))
        unresolved = unresolved.filter(
            add_level(false_positives, n_false_positives, error_rate)
        )


def _hash_indices(n_hashes: int) -> Column:
    return sequence(lit(1), lit(n_hashes))


def _bit_index(key: Column, hash_index: Column, seed: int, n_bits: int) -> Column:
    """Return the key's bit index under the given hash function."""
    return pmod(xxhash64(lit(seed), hash_index, key), lit(n_bits))


def _build_bloom_filter(
    keys: DataFrame, n_words: int, n_hashes: int, seed: int
) -> BloomFilter:
    probes = keys.select("key", explode(_hash_indices(n_hashes)).alias("number"))
    bit_index = _bit_index(col("key"), col("number"), seed, 64 * n_words)
    by_word = probes.select(bit_index.alias("place")).groupBy(
        shiftright("place", 6).cast("int")
    )
    indices, masks = (
        by_word.agg(expr("bit_or(shiftleft(1L, int(place % 64)))")).toArrow().columns
    )
    bitset = np.zeros(n_words, "<i8")
    bitset[indices.to_numpy()] = masks.to_numpy()
    return BloomFilter(bitset.tobytes(), n_hashes, seed)
