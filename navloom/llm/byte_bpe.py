"""Byte-level BPE tokenisation with merges vectorised across batches of words.

The distinct words of many documents are stored in one linked list of byte tokens. An inverted
index maps the rank of each token pair to its positions. Merges are applied in rank order, each at
all its positions at once, and only the pairs adjacent to a merge are looked up again.
Each worker processes its own partitions, so no text is shuffled.
"""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from navloom.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    sorted_distinct,
    to_list_array,
)
from navloom.llm.texts import map_texts
from navloom.llm.word_cache import WordCache, concat_lists, cache_per_worker

# Pre-tokenisation pattern for the rank files. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Approximate text size per batch. A batch's uncached words are encoded in one merge pass.
MERGE_BATCH_BYTES = 8 * 2**20

# Sentinel for a word separator, a position removed by a merge, or a missing rank.
_NONE = -1


class ByteBpe:
    """BPE column functions for a vocabulary loaded from a file of "base64-token rank" lines.

    Rows are encoded independently, so duplicates get the same ids and empty input stays empty.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        with open(ranks_path, "rb") as file:
            source = file.read()
        if sum(len(token) == 1 for token in _parse_ranks(source)) < 256:
            raise ValueError(f"{ranks_path} does not have a token for every byte.")
        self._codec = cache_per_worker(spark, _Codec, source)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as ids without special tokens. Null or empty text yields no ids."""

        def encode_batch(texts: list[bytes]) -> pa.Array:
            return self._codec().encode(texts)

        return map_texts(encode_batch, text, "array<int>", MERGE_BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null ids, unknown ids and null arrays yield no bytes."""

        def evaluate(id_lists: pa.Array) -> pa.Array:
            return self._codec().decode(id_lists)

        return arrow_udf(evaluate, "binary")(ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""

        def kernel(texts: list[bytes]) -> pa.Array:
            ids = self._codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._codec().decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            kernel, text, "struct<ids: array<int>, decoded: binary>", MERGE_BATCH_BYTES
        )


def _parse_ranks(source: bytes) -> dict[bytes, int]:
    fields = source.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


class _Codec:
    """Batch encoder and decoder backed by lookup tables built from a vocabulary."""

    def __init__(self, source: bytes) -> None:
        self._ranks = ranks = _parse_ranks(source)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NONE)]).T.copy()
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 2)]
        )
        self.encode = WordCache(self._encode_words)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), b""
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank (also the merged token's id), or ``_NONE`` if it has none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        match_index: dict[str, int] = {}
        indices, counts = [], []
        for word in words:
            matches = self._split(word.decode(errors="surrogateescape"))
            counts.append(len(matches))
            for match in matches:
                indices.append(match_index.setdefault(match, len(match_index)))
        ids = self._encode_matches(
            [match.encode(errors="surrogateescape") for match in match_index]
        )
        return concat_lists(ids.take(indices), sizes_to_offsets(counts))

    def _encode_matches(self, matches: list[bytes]) -> pa.Array:
        sizes = np.array([len(match) for match in matches])
        separators = sizes_to_offsets(sizes + 1)
        tokens = self._byte_ids[
            np.frombuffer(b" ".join([b"", *matches, b""]), np.uint8)
        ]
        tokens[separators] = _NONE

        # A match that is in the vocabulary maps directly to its id, even if merges cannot reach it.
        match_ids = np.array([self._ranks.get(match, _NONE) for match in matches])
        in_vocab = np.flatnonzero(match_ids != _NONE)
        tokens[concat_ranges(separators[in_vocab] + 1, sizes[in_vocab])] = _NONE
        tokens[separators[in_vocab] + 1] = match_ids[in_vocab]

        _BpeMerger(self, tokens, separators).run()
        remaining = np.flatnonzero(tokens != _NONE)
        return to_list_array(tokens[remaining], np.searchsorted(remaining, separators))


class _BpeMerger:
    """Apply BPE merges to ``tokens`` in place. Pairs are indexed by their left token's position."""

    def __init__(
        self, codec: _Codec, tokens: np.ndarray, separators: np.ndarray
    ) -> None:
        self._rank_of = codec.rank_of
        self._tokens = tokens
        self._gaps = separators
        positions = np.arange(len(tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_ranks = np.full(len(tokens), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._enter(positions[:-1])

    def run(self) -> None:
        while self._due:
            rank = heapq.heappop(self._due)
            candidates = np.concatenate(self._index.pop(rank))
            valid = candidates[self._pair_ranks[candidates] == rank]
            if len(valid):
                self._merge(rank, self._ready(rank, sorted_distinct(valid)))

    def _enter(self, positions: np.ndarray) -> None:
        """Look up the pairs at these positions and enqueue the mergeable ones by rank."""
        ranks = self._rank_of(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._pair_ranks[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank in self._index:
                self._index[rank].append(positions[start:end])
            elif rank != _NONE:
                self._index[rank] = [positions[start:end]]
                heapq.heappush(self._due, rank)

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that can merge at once while preserving left-to-right semantics."""
        word_ids = self._gaps.searchsorted(positions)
        same_word = word_ids[:-1] == word_ids[1:]
        if not same_word.any():
            return positions
        if self._is_overtaken(rank, positions[:-1][same_word]):
            self._enter(positions[1:][same_word])
            return positions[np.append(True, ~same_word)]
        # Where pairs overlap, as in a run of the same letter, merge every other pair.
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        run_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _is_overtaken(self, rank: int, positions: np.ndarray) -> bool:
        """Return whether merging here could create a lower-ranked pair that must be merged next."""
        merged = np.full(len(positions) + 1, rank)
        left = np.concatenate([self._tokens[self._before[positions]], merged])
        right = np.concatenate(
            [merged, self._tokens[self._after[self._after[positions]]]]
        )
        ranks = self._rank_of(left, right)
        return bool(((ranks != _NONE) & (ranks < rank)).any())

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._pair_ranks[right_positions] = _NONE
        self._after[positions], self._before[next_positions] = next_positions, positions
        self._enter(np.concatenate([self._before[positions], positions]))
