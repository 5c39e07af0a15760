"""Link highly overlapping members of a group, with no false negatives and no all-pairs comparison.

The input schema is the same as for :func:`navloom.operators.pairs.weighted_overlaps`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    log,
    min_by,
    pmod,
    when,
    xxhash64,
)

from navloom.operators.joins import lookup
from navloom.operators.pairs import spanning_overlaps
from navloom.scratch import materialize

# Items per MinHash signature. More items mean fewer collisions between dissimilar members, but
# also between near-duplicates.
MINHASH_SIGNATURE_SIZE = 3

EDGE_COLUMNS = ("member_a", "member_b")


def overlap_links(weights: DataFrame, threshold: float, places: int) -> DataFrame:
    """Return edges with the same connected components as all pairs with overlap >= ``threshold``.

    Overlaps are rounded to ``places`` decimals. Near-duplicates cost one edge each: they are first
    linked to a hub, then compared as one cluster, using their maximum weight per item as an upper
    bound. Clusters are linked through their hubs. Individual members are compared only when the
    hubs' overlap is below the threshold but the upper bound is not.
    """
    if threshold <= 0:
        raise ValueError(f"the threshold must be positive, not {threshold}")
    min_overlap = threshold - 10.0**-places / 2
    clusters = materialize(_cluster_by_minhash(weights, min_overlap))
    weight = col("weight")
    is_hub = col("member") == col("hub")
    cluster_weights = (
        lookup(weights, clusters, ["member"])
        .groupBy("hub", "group", "item")
        .agg(F.max(when(is_hub, weight).otherwise(0.0)), F.max(weight))
        .toDF("member", "group", "item", "weight", "most")
    )
    hub_links = materialize(
        spanning_overlaps(materialize(cluster_weights), min_overlap)
    )

    links = clusters.select("hub", "member").toDF(*EDGE_COLUMNS).union(hub_links)
    unresolved_hubs = hub_links.filter(col("member_b").isNull()).select(
        col("member_a").alias("hub")
    )
    if not unresolved_hubs.isEmpty():
        members = lookup(clusters, unresolved_hubs, ["hub"], "left_semi")
        member_weights = lookup(weights, members, ["member"], "left_semi").withColumn(
            "most", weight
        )
        links = links.union(spanning_overlaps(materialize(member_weights), min_overlap))
    return links.filter(col("member_a") != col("member_b"))


def _cluster_by_minhash(weights: DataFrame, min_overlap: float) -> DataFrame:
    """Assign a ``hub`` to each member whose total weight is at least ``min_overlap``.

    Each member is compared with the lowest member that shares its weighted MinHash signature. That
    member becomes its hub if they overlap enough. Otherwise it is its own hub.
    """

    def weighted_minhash(seed: int) -> Column:
        item_hash = xxhash64(lit(seed), "item")
        uniform = (pmod(item_hash, lit(2**32)) + 0.5) / 2**32
        return min_by(item_hash, -log(uniform) / col("weight"))

    signature = xxhash64(*map(weighted_minhash, range(MINHASH_SIGNATURE_SIZE))).alias(
        "signature"
    )
    signatures = (
        weights.groupBy(col("member").alias("member_a"), "group")
        .agg(signature, F.sum("weight").alias("total"))
        .filter(col("total") >= min_overlap)
    )
    candidate_hubs = signatures.groupBy("group", "signature").agg(
        F.min("member_a").alias("member_b")
    )
    overlaps = _compute_pair_overlaps(
        lookup(signatures, candidate_hubs, ["group", "signature"]), weights
    )
    hub = when(col("overlap") >= min_overlap, col("member_b")).otherwise(
        col("member_a")
    )
    return overlaps.select(col("member_a").alias("member"), hub.alias("hub"))


def _compute_pair_overlaps(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the exact ``overlap`` of each pair. The pairs must be distinct."""
    item_weights = weights.select("member", "item", "weight")
    weights_a, weights_b = (
        item_weights.toDF(f"member_{side}", "item", f"weight_{side}") for side in "ab"
    )
    shared_weight = least("weight_a", coalesce("weight_b", lit(0.0)))
    pair_items = lookup(pairs.select(*EDGE_COLUMNS), weights_a, ["member_a"])
    joined = lookup(pair_items, weights_b, ["member_b", "item"], "left")
    return joined.groupBy(*EDGE_COLUMNS).agg(F.sum(shared_weight).alias("overlap"))
