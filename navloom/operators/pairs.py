"""Pairwise comparisons between members of a group, such as the funds of one fund house.

Group sizes can be heavily skewed. Each group is therefore split into blocks of a fixed target size,
and each pair of blocks (a tile) is processed separately, so per-task work is independent of group
size.

Inputs have string columns ``member`` and ``group``, and each member belongs to one group. Output
pairs are ordered so that ``member_a`` < ``member_b``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from navloom.operators.frames import drop_null_rows
from navloom.operators.joins import lookup
from navloom.operators.kernels import (
    correlations,
    pair_ends,
    shared_weights,
    spanning_forest,
    tile_sides,
)

BLOCK_SIZE = 256

# Blocks can be larger when a tile emits few pairs. At this size the overlap matrix takes 32 MiB.
SEARCH_BLOCK_SIZE = 2048


def series_correlations(
    series_df: DataFrame,
    members_df: DataFrame,
    min_days: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the ``correlation`` of each member pair's daily series over ``n_days`` common days.

    ``series_df`` has one ``value`` per member and ``date``; ``members_df`` maps members to groups.
    Pairs with fewer than ``min_days`` in common are dropped. Each tile is computed with a few
    matrix products, which avoids a self-join on date.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("member")
        points = tile["points"].combine_chunks()
        days, values = (field.to_numpy() for field in points.flatten().flatten())
        unique_days, day_indices = np.unique(days, return_inverse=True)
        matrix = np.full((len(tile), len(unique_days)), np.nan)
        matrix[points.value_parent_indices().to_numpy(), day_indices] = values
        left, right, unique_pair_mask = tile_sides(tile)
        n_days, correlation = correlations(matrix[left], matrix[right])
        i, j = np.nonzero(unique_pair_mask & (n_days >= min_days))
        return pa.table(
            {
                **pair_ends(tile, left[i], right[j]),
                "group": tile["group"].take(left[i]),
                "n_days": n_days[i, j],
                "correlation": pa.array(
                    correlation[i, j], mask=np.isnan(correlation[i, j])
                ),
            }
        )

    points_df = (
        drop_null_rows(series_df, "value")
        .groupBy("member")
        .agg(
            collect_list(struct(unix_date("date").alias("day"), "value")).alias(
                "points"
            )
        )
        .filter(size("points") >= min_days)
    )
    tiles_df = _replicate_to_tiles(
        points_df.join(_assign_blocks(members_df, block_size), "member")
    )
    schema = "member_a string, member_b string, `group` string, n_days bigint, correlation double"
    return tiles_df.groupBy("group", "low", "high").applyInArrow(correlate_tile, schema)


def weighted_overlaps(weights_df: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute the shared item count ``n_common`` and weighted ``overlap`` of each member pair.

    ``weights_df`` has one positive ``weight`` per member and ``item``, and is scanned several
    times. The overlap is the sum of the smaller weight over all shared items. The item is part of
    the join key, so pairs with no items in common are never generated.
    """
    return (
        _pair_members_by_item(
            weights_df.select("member", "group", "item", "weight"), block_size
        )
        .groupBy("member_a", "member_b", "group")
        .agg(
            count("*").alias("n_common"),
            F.sum(least("low_weight", "high_weight")).alias("overlap"),
        )
    )


def spanning_overlaps(
    weights_df: DataFrame, min_overlap: float, block_size: int = SEARCH_BLOCK_SIZE
) -> DataFrame:
    """Return a subset of overlap graph edges that preserves the graph's connected components.

    Two members share an edge if their overlap is at least ``min_overlap``, which must be positive.
    Each ``weight`` has an upper bound in ``most``. A member that the upper bounds would link to
    another component of its tile is ambiguous, and is emitted as ``member_a`` with a null
    ``member_b``.

    Each member is shuffled to each of its tiles as a single row. A tile computes overlaps with an
    inverted index from item to members and emits a spanning forest instead of all its pairs.
    """

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("member")
        baskets = tile["basket"].combine_chunks()
        items, weights, max_weights = baskets.flatten().flatten()
        coo_indices = baskets.value_parent_indices(), items.dictionary_encode().indices
        left, right, _ = tile_sides(tile)

        def meets_threshold(item_weights: pa.Array) -> np.ndarray:
            arrays = (array.to_numpy() for array in (*coo_indices, item_weights))
            return shared_weights(*arrays, left, right) >= min_overlap

        i, j = np.nonzero(meets_threshold(weights))
        edge_indices, roots = spanning_forest(len(tile), left[i], right[j])
        edges = pa.table(pair_ends(tile, left[i[edge_indices]], right[j[edge_indices]]))
        if max_weights.equals(weights):
            return edges
        new_edge_mask = meets_threshold(max_weights) & (
            roots[left][:, None] != roots[right]
        )
        ambiguous = tile["member"].take(
            np.union1d(
                left[new_edge_mask.any(axis=1)], right[new_edge_mask.any(axis=0)]
            )
        )
        return pa.concat_tables(
            [edges, pa.table({"member_a": ambiguous})], promote_options="default"
        )

    basket = sort_array(collect_list(struct("item", "weight", "most"))).alias("basket")
    tiles_df = _replicate_to_tiles(
        _assign_blocks(weights_df.groupBy("group", "member").agg(basket), block_size)
    )
    schema = "member_a string, member_b string"
    return tiles_df.groupBy("group", "low", "high").applyInArrow(
        find_spanning_edges, schema
    )


def _pair_members_by_item(df: DataFrame, block_size: int) -> DataFrame:
    """Self-join within each group to get one row per member pair and shared item.

    Pairs are ordered so that ``member_a`` < ``member_b``. Each non-key input column appears twice,
    prefixed with ``low_`` and ``high_``.
    """
    tiles_df = _replicate_to_tiles(_assign_blocks(df, block_size))
    join_keys = ["group", "low", "high", "item"]
    value_cols = [name for name in df.columns if name not in join_keys]
    left_df, right_df = (
        tiles_df.filter(col("block") == col(side))
        .select(*join_keys, *value_cols)
        .toDF(*join_keys, *(f"{side}_{name}" for name in value_cols))
        for side in ("low", "high")
    )
    member_cols = ("low_member", "high_member")
    return (
        left_df.join(right_df, join_keys)
        .filter((col("low") < col("high")) | (col("low_member") < col("high_member")))
        .withColumns(
            {"member_a": least(*member_cols), "member_b": greatest(*member_cols)}
        )
    )


def _assign_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each group's members into blocks of roughly ``block_size`` members."""
    n_blocks = ceil(count_distinct("member") / block_size).alias("n_blocks")
    with_n_blocks_df = lookup(df, df.groupBy("group").agg(n_blocks), ["group"])
    return with_n_blocks_df.withColumn(
        "block", pmod(xxhash64("member"), col("n_blocks"))
    )


def _replicate_to_tiles(blocked_df: DataFrame) -> DataFrame:
    """Replicate each row to every tile, or (``low``, ``high``) block pair, containing its block."""
    other_block = explode(sequence(lit(0), col("n_blocks") - 1))
    return (
        blocked_df.withColumn("other", other_block)
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("n_blocks", "other")
    )
