"""Exact top-k inner product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Each block of vectors is stored as one bitmap (slice) per bit position of each dimension, with one
bit per row. A query is scored against a whole block by adding slices with bitwise operations, which
yields bit-sliced scores. The top rows are then selected from the most significant slice downward.
Spark pairs every index block with every query block (a tile) and merges the per-tile results.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    when,
    xxhash64,
)

from navloom.llm.arrays import from_list_array
from navloom.llm.vectors import is_valid_vector, levels, to_matrix
from navloom.operators.ranking import top_k_per_group

_INDEX_SCHEMA = (
    "block long, ids array<long>, lows array<long>, depth long, slices binary"
)

# Queries are scored in batches sized so that one operand has about this many 64-bit words.
_OPERAND_WORDS = 2**14

_TILES_PER_TASK = 32

# Tasks clip scores to this magnitude. A clipped score raises an error if it reaches the top k.
_OVERFLOW_SENTINEL = 2**63 - 1


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    scale: float = 64,
    exclude_own: bool = True,
    block_rows: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` and are quantized with :func:`quantise`. The score
    is the integer inner product, with the shorter vector zero-padded. Ties are broken by smaller id.
    If there are fewer than ``k`` vectors, all are returned. With ``exclude_own``, a query never
    matches the vector with the same id. The result is empty if either input is empty.

    Scores are compared exactly regardless of magnitude. The job fails if a score in the result
    overflows 64 bits.
    """
    n_blocks = vectors.count() // block_rows + 1
    n_query_blocks = queries.count() // block_queries + 1
    vector_blocks_df = quantise(vectors, scale).withColumn(
        "block", _hash_block_id(n_blocks)
    )
    index_df = vector_blocks_df.groupBy("block").applyInArrow(
        _build_block_index, _INDEX_SCHEMA
    )
    query_blocks_df = quantise(queries, scale).withColumn(
        "query_block", _hash_block_id(n_query_blocks)
    )

    # Tiles are small but CPU-heavy, so set the partition count explicitly instead of by input size.
    tile_key = ("block", "query_block")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, n_blocks * n_query_blocks // _TILES_PER_TASK)

    def group_by_tile(
        df: DataFrame, other_block_col: str, n_other_blocks: int
    ) -> DataFrame:
        other_block_ids = explode(
            sequence(lit(0).cast("long"), lit(n_other_blocks - 1))
        )
        return (
            df.withColumn(other_block_col, other_block_ids)
            .repartition(n_tasks, *tile_key)
            .groupBy(*tile_key)
        )

    def search_tile(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(index_block, query_block, k, exclude_own)

    cogrouped = group_by_tile(index_df, "query_block", n_query_blocks).cogroup(
        group_by_tile(query_blocks_df, "block", n_blocks)
    )
    candidates_df = cogrouped.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k_df = top_k_per_group(
        candidates_df, ["query_id"], k, [desc("score"), asc("vec_id")]
    )
    error_message = format_string(
        "The score of %d for %d overflows 64 bits.", "vec_id", "query_id"
    )
    score = when(F.abs("score") < _OVERFLOW_SENTINEL, col("score")).otherwise(
        raise_error(error_message)
    )
    return top_k_df.select(
        "query_id", col("place").alias("rank"), "vec_id", score.alias("score")
    )


def quantise(vectors: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and ``levels``, which is ``floor(scale * x)`` for each component ``x``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep the lexicographically largest vector. The job fails if a quantized value overflows.
    """
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    grouped = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return grouped.agg(F.max(levels("embedding", scale)).alias("levels"))


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks))


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    padded = np.pad(mask, [(0, 0), (0, -mask.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _build_block_index(rows: pa.Table) -> pa.Table:
    """Build a block's index row, encoding each dimension as a delta from its block minimum."""
    rows = rows.sort_by("vec_id")
    matrix = to_matrix(rows["levels"], 1)
    mins = matrix.min(axis=0)
    deltas = (matrix - mins).T
    bit_depth = max(int(deltas.max()).bit_length(), 1)
    slices = np.stack(
        [_pack_bitmaps(deltas >> bit_pos & 1 == 1) for bit_pos in range(bit_depth)],
        axis=1,
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "lows": [mins],
            "depth": [bit_depth],
            "slices": [slices.tobytes()],
        }
    )


def _search_block(
    block: pa.Table, queries: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if block.num_rows and queries.num_rows:
        (ids, _), (mins, _) = from_list_array(block["ids"]), from_list_array(
            block["lows"]
        )
        bit_depth = block["depth"][0].as_py()
        slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
            len(mins), bit_depth, -1
        )
        operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:1])])
        query_ids = queries["vec_id"].to_numpy()
        weights = to_matrix(queries["levels"], len(mins))[:, : len(mins)]
        positive, negative = _signed_digits(weights)
        score_bounds = np.abs(weights) @ (np.abs(mins) + 2.0**bit_depth)
        dtype = np.int64 if score_bounds.max() < 2.0**62 else object
        # Adding a dimension's complement instead of subtracting it biases all rows equally.
        biases = negative.astype(dtype).sum(axis=1) * (2**bit_depth - 1)
        base_scores = weights.astype(dtype) @ mins.astype(dtype) - biases

        batch_size = max(1, _OPERAND_WORDS // slices[0].size)
        for start in range(0, len(query_ids), batch_size):
            batch = slice(start, start + batch_size)
            sums = _weighted_sums(
                operands, np.hstack([positive[batch], negative[batch]])
            )
            eligible = _pack_bitmaps(
                (ids != query_ids[batch, None]) | (not exclude_own)
            )
            query_idx, row_idx = _select_top_k_rows(sums, eligible, k)
            scores = base_scores[batch][query_idx] + _decode_sums(
                sums, query_idx, row_idx, dtype
            )
            scores = scores.clip(-_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL).astype(
                np.int64
            )
            results.append(
                np.stack([query_ids[batch][query_idx], ids[row_idx], scores])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _signed_digits(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split weights into positive and negative parts with the fewest set bits, e.g. 7 = 8 - 1."""
    half = np.abs(weights) >> 1
    three_halves = np.abs(weights) + half
    positive = three_halves & ~half
    negative = half & ~three_halves
    return np.where(weights < 0, negative, positive), np.where(
        weights < 0, positive, negative
    )


class _CarrySaveSum:
    """Carry-save adder for bitmaps. Defers carries by holding up to two bitmaps per bit position."""

    def __init__(self) -> None:
        self.columns: dict[int, list[np.ndarray]] = defaultdict(list)

    def add(self, power: int, bits: np.ndarray) -> None:
        """Add ``bits * 2**power``. Later additions modify ``bits`` in place."""
        while len(column := self.columns[power]) == 2:
            first, second = column
            carry = first & second
            first ^= second
            carry |= np.bitwise_and(first, bits, out=second)
            first ^= bits
            column.pop()
            power, bits = power + 1, carry
        column.append(bits)


def _weighted_sums(operands: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the operands' weighted sum per row of weights as slices, least significant first."""
    partial_sum = _CarrySaveSum()
    for power in range(int(weights.max()).bit_length()):
        is_bit_set = weights >> power & 1 == 1
        # Queries that need fewer operands are padded with the last operand, which is all zeros.
        selected = np.sort(
            np.where(is_bit_set, np.arange(is_bit_set.shape[1]), len(operands) - 1),
            axis=1,
        )
        for operand_indices in selected.T[: is_bit_set.sum(axis=1).max()]:
            partial_sum.add(power, operands[operand_indices])

    # Each operand's slices were summed independently above. Now shift each to its bit position.
    total = _CarrySaveSum()
    for power, column in partial_sum.columns.items():
        for operand in column:
            for bit_pos, bits in enumerate(operand.swapaxes(0, 1).copy()):
                total.add(power + bit_pos, bits)
    sums: list[np.ndarray] = []
    while len(sums) <= max(total.columns, default=0):
        column = total.columns[len(sums)]
        if len(column) != 1:
            total.add(len(sums), np.zeros((len(weights), operands.shape[2]), "<u8"))
        sums.append(column[0])
    return sums


def _select_top_k_rows(
    sums: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query and row indices of each query's top ``k`` sums. Ties go to earlier rows."""
    selected, tied = np.zeros_like(eligible), eligible
    for bits in reversed(sums):
        candidates = selected | (tied & bits)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bits, ~bits)
    n_remaining = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    query_idx, row_idx = _unpack_bitmaps(tied).nonzero()
    keep_mask = (
        np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
        < n_remaining[query_idx]
    )
    return tuple(
        np.hstack(
            [
                _unpack_bitmaps(selected).nonzero(),
                (query_idx[keep_mask], row_idx[keep_mask]),
            ]
        )
    )


def _decode_sums(
    sums: list[np.ndarray], query_idx: np.ndarray, row_idx: np.ndarray, dtype: type
) -> np.ndarray:
    """Decode the bit-sliced sums at the given indices into ``dtype``, which must fit them."""
    digits = (
        np.stack([bits[query_idx, row_idx // 64] for bits in sums]).view(np.int64)
        >> row_idx % 64
        & 1
    )
    return (digits.astype(dtype) << np.arange(len(digits)).astype(dtype)[:, None]).sum(
        axis=0
    )
