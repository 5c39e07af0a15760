"""Range sharding that minimises the size of the largest shard (minimax contiguous partitioning).

Identical texts form a group that is never split across shards, and groups are ordered by text
hash. A binary search finds the minimum capacity at which greedily filled shards fit all groups,
and that greedy fill determines the shard boundaries.

The search does not collect every group. It works on the total sizes of runs of consecutive groups
and assumes that a run can be split anywhere, which gives a lower bound on the capacity. Spark then
splits the runs near the boundaries, and the search repeats until every boundary falls between two
groups. At that point the result is exact.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    explode,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from navloom.llm.arrays import sizes_to_offsets
from navloom.llm.numbering import with_group_row_number
from navloom.llm.texts import utf8_bytes
from navloom.scratch import materialize

# A run holds the groups that share the prefix ``key >> shift``. Initially there are at most 4,096.
_INITIAL_SHIFT = 52
_SPLIT_BITS = 8

# Soft limit on new runs per round. Runs containing a boundary are split even if they exceed it.
_RUNS_PER_ROUND = 2**14


@dataclass(frozen=True)
class ShardPlan:
    """The size of the largest shard and the starting key of every shard after the first."""

    capacity: int
    first_keys: tuple[int, ...]

    def shard_of(self, key: Column) -> Column:
        """Return the zero-based shard index for a group key."""
        first_keys = lit(list(self.first_keys)).cast("array<long>")
        return size(F.filter(first_keys, lambda first_key: first_key <= key))


def shard_documents(documents: DataFrame, n_shards: int = 16) -> DataFrame:
    """Return a manifest with each row's ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one. Null and empty texts form a single group.
    ``slot`` is the zero-based position within the shard, ordered by group and then by id; duplicate
    rows and rows with a null id each get their own slot. A group larger than the average shard sets
    the capacity. Shards are empty only if there are fewer groups than shards. Other columns are
    ignored, and empty input gives an empty manifest.
    """
    checksum = crc32(utf8_bytes("text")).alias("text_crc32")
    row_id = monotonically_increasing_id()
    sized_df = materialize(
        documents.select(
            "doc_id", _document_size(), checksum, _key(), row_id.alias("row")
        )
    )
    sharded_df = sized_df.withColumn(
        "shard", plan_shards(sized_df, n_shards).shard_of(col("key"))
    )
    return with_group_row_number(
        sharded_df, "shard", ["key", "doc_id", "row"], "slot"
    ).drop("key", "row")


def write_shards(documents: DataFrame, path: str, n_shards: int = 16) -> ShardPlan:
    """Write the rows as Parquet to a new directory, with one ``shard=N`` partition per shard.

    Shard assignments match :func:`shard_documents`, and the text column is never shuffled. An
    existing ``shard`` column in the input is replaced.
    """
    plan = plan_shards(
        materialize(documents.select(_key(), _document_size())), n_shards
    )
    documents.withColumn("shard", plan.shard_of(_key())).write.partitionBy(
        "shard"
    ).parquet(path)
    return plan


def plan_shards(rows: DataFrame, n_shards: int) -> ShardPlan:
    """Partition rows with a long ``key`` and a positive ``size`` into key ranges in a few scans."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    runs = _aggregate_runs(
        rows.select("key", "size", lit(_INITIAL_SHIFT).alias("shift"))
    )
    if not runs.num_rows:
        return ShardPlan(0, ())
    while True:
        runs = runs.sort_by("first")
        offsets = sizes_to_offsets(runs["size"].to_numpy())
        splittable = runs["first"].to_numpy() < runs["last"].to_numpy()
        capacity = _find_min_capacity(offsets, splittable, n_shards)
        shard_ends = _greedy_shard_ends(offsets, splittable, capacity, n_shards)
        if np.isin(shard_ends, offsets).all():
            break
        split_mask = _runs_to_split(runs, offsets, splittable, shard_ends)
        runs = pa.concat_tables(
            [runs.filter(~split_mask), _split(rows, runs.filter(split_mask))]
        )
    boundaries = _split_largest_shards(
        sorted({0, *offsets.searchsorted(shard_ends)}), offsets, n_shards
    )
    return ShardPlan(
        capacity, tuple(runs["first"][i].as_py() for i in boundaries[1:-1])
    )


def _key() -> Column:
    return xxhash64(utf8_bytes("text")).alias("key")


def _document_size() -> Column:
    return (length(utf8_bytes("text")).cast("long") + 1).alias("size")


def _aggregate_runs(rows: DataFrame) -> pa.Table:
    runs_df = rows.groupBy("shift", expr("shiftright(key, shift)").alias("prefix")).agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.sum("size").alias("size"),
        count("*").alias("n_rows"),
    )
    return runs_df.toArrow().cast(pa.schema(dict.fromkeys(runs_df.columns, pa.int64())))


def _split(rows: DataFrame, runs: pa.Table) -> pa.Table:
    """Split runs on a longer key prefix. Runs with few rows are split directly into groups."""
    next_shift = greatest(col("shift") - _SPLIT_BITS, lit(0))
    next_shift = when(col("n_rows") > 2**_SPLIT_BITS, next_shift).otherwise(0)
    runs_df = rows.sparkSession.createDataFrame(runs).select(
        "shift", "prefix", next_shift.alias("finer")
    )
    shift = explode(lit(runs["shift"].unique().to_pylist())).alias("shift")
    keyed_df = rows.select("key", "size", shift).withColumn(
        "prefix", expr("shiftright(key, shift)")
    )
    matched_df = keyed_df.join(broadcast(runs_df), ["shift", "prefix"])
    return _aggregate_runs(
        matched_df.select("key", "size", col("finer").cast("int").alias("shift"))
    )


def _greedy_shard_ends(
    offsets: np.ndarray, splittable: np.ndarray, capacity: int, n_shards: int
) -> list[int]:
    """Return each shard's end offset when shards are filled greedily up to ``capacity``."""
    shard_ends = [0]
    for _ in range(n_shards):
        max_end = min(shard_ends[-1] + capacity, offsets[-1])
        run_idx = offsets.searchsorted(max_end, "right") - 1
        shard_ends.append(
            max_end
            if max_end == offsets[-1] or splittable[run_idx]
            else offsets[run_idx]
        )
    return shard_ends[1:]


def _find_min_capacity(
    offsets: np.ndarray, splittable: np.ndarray, n_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return (
            _greedy_shard_ends(offsets, splittable, capacity, n_shards)[-1]
            == offsets[-1]
        )

    return bisect.bisect_left(range(offsets[-1] + 1), True, key=is_feasible)


def _runs_to_split(
    runs: pa.Table, offsets: np.ndarray, splittable: np.ndarray, shard_ends: list[int]
) -> np.ndarray:
    """Select splittable runs containing a boundary, then the nearest ones it may move into next."""
    boundary_runs = np.array(
        [-runs.num_rows, *(offsets.searchsorted(shard_ends, "right") - 1)]
    )
    candidates = np.flatnonzero(splittable)
    next_idx = boundary_runs.searchsorted(candidates)
    distances = np.minimum(
        boundary_runs[next_idx] - candidates, candidates - boundary_runs[next_idx - 1]
    )
    by_distance = candidates[np.argsort(distances, kind="stable")]
    n_subruns = np.minimum(runs["n_rows"].to_numpy()[by_distance], 2**_SPLIT_BITS)
    n_selected = max(
        (n_subruns.cumsum() <= _RUNS_PER_ROUND).sum(), (distances == 0).sum()
    )
    return np.isin(np.arange(runs.num_rows), by_distance[:n_selected])


def _split_largest_shards(
    boundaries: list[int], offsets: np.ndarray, n_shards: int
) -> list[int]:
    """Halve the largest shards while any shard is unused, as happens when one group is huge."""
    while len(boundaries) <= n_shards:
        shards = [
            (start, end) for start, end in pairwise(boundaries) if end - start > 1
        ]
        if not shards:
            break
        start, end = max(
            shards, key=lambda shard: offsets[shard[1]] - offsets[shard[0]]
        )
        imbalance = np.abs(2 * offsets[start + 1 : end] - offsets[start] - offsets[end])
        bisect.insort(boundaries, start + 1 + imbalance.argmin())
    return boundaries
