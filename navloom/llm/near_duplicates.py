"""Near-duplicate detection with bottom-k MinHash sketches, verified by exact Jaccard similarity.

1. Hash each document's shingles with a single hash function and keep the k smallest values as its
   sketch. Documents with identical shingle sets are collapsed to one representative.
2. Build an inverted index on the sketch values. Matching sketches share enough values to co-occur
   in one of their shortest posting lists, so a document joins only those (prefix filtering); most
   join none. Lists with the same minimum id are merged into a candidate group, so that similar
   documents are compared a few times rather than k times.
3. Split each oversized group (one too large for a single block) into blocks, and replicate its
   first document and its most representative one, the anchor, to every block. Matches within the
   blocks form components. Counting the shingles exclusive to a document's own component then rules
   out any further match for most documents.
4. Screen the rest of each oversized group, and all other groups, without reading their text. Sketch
   overlap selects pairs, and a bitmap of a few bits per shingle strictly bounds their similarity.
5. Fetch text for the candidates only, into tiles of bounded size. There the union sketch's estimate
   filters pairs, and the full sets verify them. Tasks emit a spanning forest, never all the pairs.

A text is therefore shuffled once for each of its few oversized groups, and otherwise only when it
is a likely match. The work is linear for exact duplicates, for clusters around common texts and for
boilerplate mixed with unique content. Pages made entirely of shared fragments still need all-pairs
screening within their groups, in tiles of thousands of sketches.
"""

from __future__ import annotations

import hashlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from navloom.llm.arrays import from_list_array
from navloom.llm.shingles import (
    SimilarityRule,
    SetSignatures,
    union_similar_sets,
    parity_bitmap,
    shingle_sets_from_column,
    shingle_sets,
    find_candidates,
)
from navloom.llm.texts import map_texts, utf8_bytes
from navloom.operators.frames import union_all
from navloom.operators.graph import connected_components
from navloom.operators.joins import lookup
from navloom.scratch import materialize

# Maximum number of ids to broadcast when filtering documents. Above it, the texts are shuffled.
MAX_BROADCAST_IDS = 2_000_000

# A document takes one slot in a block per this many shingles, rounded up.
_SHINGLES_PER_SKETCH_SLOT = 2048

# Multiplier on the block count of an oversized group. Its blocks mainly serve to compare members
# with the anchor, and the number of comparisons within a block is quadratic in its size.
_BLOCK_SPLIT_FACTOR = 4

# Sketches are small, so each task screens the pairs between two buckets of this many blocks each.
_BLOCKS_PER_BUCKET = 32


def find_near_duplicates(
    documents: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    sketch_size: int = 64,
    miss_rate: float = 1e-9,
    block_size: int = 256,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``.
    Words are split on ASCII whitespace, and A to Z are lowercased. ``component_id`` is the smallest
    id in the connected component of matches, and that document is kept. There are no false
    positives, and a match is missed with probability below ``miss_rate``. ``block_size`` and
    ``max_broadcast`` do not affect the result.

    A text that is null or has no words matches nothing. Neither does a row with a null id, which is
    kept and has a null component. Duplicate rows get the same result; different texts with the same
    id may end up in one component. Other columns are ignored, and empty input gives empty output.
    """
    rule = SimilarityRule.of(similarity, shingle_words, sketch_size, miss_rate)
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, rule))
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))

    members = materialize(_group_members(eligible, rule, block_size))
    signatures = eligible.select("doc_id", "n_shingles", "sketch", "parities")
    encoded = texts.withColumn("text", utf8_bytes("text"))
    components = _find_components(
        members, encoded, signatures, rule, block_size, max_broadcast
    )

    representatives = eligible.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    fingerprint_labels = lookup(representatives, components, ["node"], "left")
    labelled = lookup(
        sketches.drop("sketch", "parities"), fingerprint_labels, ["fingerprint"], "left"
    )
    doc_id = col("doc_id")
    component_id = when(doc_id.isNotNull(), coalesce("smallest", "node", doc_id))
    is_kept = doc_id.eqNullSafe(component_id).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, *, max_broadcast: int = MAX_BROADCAST_IDS, **options: float
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, deduplicated, with all columns."""
    labelled = find_near_duplicates(documents, max_broadcast=max_broadcast, **options)
    by_id = labelled.filter(col("doc_id").isNotNull()).groupBy("doc_id")
    by_id = by_id.agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
    affected = materialize(by_id.filter(~col("kept") | (col("n_rows") > 1)))
    unaffected = _join_ids(documents, affected, "left_anti", max_broadcast)
    if affected.filter("kept").isEmpty():
        return unaffected
    duplicated = _join_ids(
        documents, affected.filter("kept"), "left_semi", max_broadcast
    )
    return unaffected.union(duplicated.dropDuplicates(["doc_id", "text"]))


def _join_ids(
    documents: DataFrame, keys: DataFrame, how: str, max_broadcast: int
) -> DataFrame:
    """Semi or anti join on the ids of the materialized ``keys``, preserving column order."""
    ids = keys.select("doc_id").alias("ids")
    ids = broadcast(ids) if keys.count() <= max_broadcast else ids
    return documents.alias("rows").join(
        ids, col("rows.doc_id") == col("ids.doc_id"), how
    )


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batch(batch: list[bytes]) -> pa.Array:
        sets = shingle_sets(batch, rule.shingle_words)
        fields = {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "sketch": [shingles[: rule.sketch_size] for shingles in sets],
            "parities": [parity_bitmap(shingles) for shingles in sets],
        }
        return pa.record_batch(fields).to_struct_array()

    schema = (
        "n_shingles long, fingerprint binary, sketch array<long>, parities array<long>"
    )
    sketched = texts.select(
        "doc_id", map_texts(sketch_batch, "text", schema).alias("set")
    )
    return sketched.select("doc_id", "set.*")


def _n_blocks(block_size: int, condition: Column | None = None) -> Column:
    """Return an aggregate for the blocks a group needs, optionally filtered by ``condition``."""
    slots = ceil(col("n_shingles") / _SHINGLES_PER_SKETCH_SLOT)
    slots = slots if condition is None else when(condition, slots).otherwise(0)
    return ceil(F.sum(slots) / block_size)


def _hash_block_id(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _group_members(
    sketches: DataFrame, rule: SimilarityRule, block_size: int
) -> DataFrame:
    """Return members of each ``group`` of two or more distinct sets, with ``anchor`` and ``n_blocks``."""
    by_set = sketches.groupBy("fingerprint", "n_shingles", "sketch")
    distinct = by_set.agg(F.min("doc_id").alias("doc_id"))
    postings = distinct.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    value_stats = postings.groupBy("value").agg(
        count("*").alias("n"), F.min("doc_id").alias("group")
    )
    shared = lookup(postings, value_stats.filter(col("n") > 1), ["value"]).groupBy(
        "doc_id"
    )
    shared = shared.agg(
        F.min("n_shingles").alias("n_shingles"),
        sort_array(collect_list(struct("n", "value", "group")))["group"].alias(
            "groups"
        ),
        F.sum("n").alias("company"),
    )

    # Prefix filter: matching sketches share a minimum number of values, so the first shared value
    # cannot be among the last few.
    n_values = least("n_shingles", lit(rule.sketch_size))
    prefix_length = (
        size("groups") - ceil(n_values * rule.least_hits / rule.sketch_size) + 1
    )
    members = shared.filter(prefix_length > 0).select(
        explode(array_distinct(F.slice("groups", 1, prefix_length.cast("int")))).alias(
            "group"
        ),
        "doc_id",
        "n_shingles",
        (col("company") / n_values).alias("typical"),
    )
    n_blocks = _n_blocks(block_size)
    groups = members.groupBy("group").agg(
        count("*").alias("n_members"),
        min_by("doc_id", struct(-col("typical"), "doc_id")).alias("anchor"),
        when(n_blocks > 1, n_blocks * _BLOCK_SPLIT_FACTOR)
        .otherwise(1)
        .alias("n_blocks"),
    )
    grouped = lookup(members, groups.filter(col("n_members") > 1), ["group"])
    return grouped.drop("n_members")


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    signatures: DataFrame,
    rule: SimilarityRule,
    block_size: int,
    max_broadcast: int,
) -> DataFrame:
    """Return each matched ``node`` with the ``smallest`` id in its connected component."""

    def enrich_from(source: DataFrame, keys: DataFrame) -> DataFrame:
        matched = _join_ids(source, keys, "left_semi", max_broadcast).distinct()
        return lookup(
            keys, matched, [name for name in source.columns if name in keys.columns]
        )

    oversized = members.filter(col("n_blocks") > 1)
    singleton_cols = col("doc_id").alias("root"), lit(False).alias("gathered")
    unresolved = members.filter(col("n_blocks") == 1)
    unresolved, edges = (
        unresolved.select("group", "doc_id", "n_shingles", *singleton_cols),
        [],
    )
    if not oversized.isEmpty():
        block_roots = materialize(
            _link_within_blocks(materialize(enrich_from(texts, oversized)), rule)
        )
        components = materialize(
            _connected_components(block_roots.select("doc_id", "root"))
        )
        assigned = block_roots.filter(col("beyond_anchor").isNotNull())
        assigned = _map_to_component_ids(
            _map_to_component_ids(assigned, "root", components), "anchor", components
        )
        assigned = materialize(
            assigned.withColumn("gathered", col("root") == col("anchor"))
        )
        unresolved = _map_to_component_ids(unresolved, "root", components).unionByName(
            _filter_link_candidates(assigned, rule)
        )
        unresolved, edges = materialize(unresolved), [components]

    candidates = materialize(
        _screen(enrich_from(signatures, unresolved), unresolved, rule, block_size)
    )
    edges.append(materialize(_link_in_tiles(enrich_from(texts, candidates), rule)))
    return _connected_components(union_all(df.toDF("doc_id", "root") for df in edges))


def _map_to_component_ids(
    rows: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with the smallest id in its component."""
    joined = lookup(
        rows, components.withColumnRenamed("node", column), [column], "left"
    )
    return joined.withColumn(column, coalesce("smallest", column)).drop("smallest")


def _link_within_blocks(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each member's ``root`` within its block, which is the ``anchor`` if they are connected.

    In a member's assigned block, ``beyond_anchor`` holds its shingles that are not in the anchor.
    A group's first document is also replicated to every block, because its component has no group
    of its own.
    """

    def link_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_anchor", "descending"), ("doc_id", "ascending")])
        sets = shingle_sets_from_column(block["text"], rule.shingle_words)
        ids = block["doc_id"].to_numpy()
        roots = union_similar_sets(sets, ids, rule)
        roots[roots == roots[0]] = ids[0]
        extra_shingles = [None] * len(sets)
        for i in np.flatnonzero(block["is_dealt"].to_numpy()):
            extra_shingles[i] = np.setdiff1d(sets[i], sets[0], assume_unique=True)
        return pa.table(
            {
                "group": block["group"],
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "root": roots,
                "anchor": np.full(len(ids), ids[0]),
                "beyond_anchor": pa.array(extra_shingles, pa.list_(pa.int64())),
            }
        )

    members = members.withColumn("is_anchor", col("doc_id") == col("anchor"))
    members = members.select("group", "doc_id", "n_blocks", "is_anchor", "text")
    assigned = members.filter(~col("is_anchor")).withColumn(
        "block", _hash_block_id("n_blocks")
    )
    blocks = assigned.select("group", "block").distinct()
    is_replicated = col("is_anchor") | (col("doc_id") == col("group"))
    replicas = lookup(blocks, members.filter(is_replicated), ["group"]).withColumn(
        "is_dealt", lit(False)
    )
    block_members = assigned.withColumn("is_dealt", lit(True)).unionByName(replicas)
    schema = (
        "group long, doc_id long, n_shingles long, root long, anchor long,"
        " beyond_anchor array<long>"
    )
    return block_members.groupBy("group", "block").applyInArrow(link_block, schema)


def _filter_link_candidates(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Keep members that could still match another component, given the shingles exclusive to theirs."""
    extra_shingle = explode("beyond_anchor").alias("shingle")
    shingles = members.select("group", "doc_id", "root", extra_shingle)
    shingle_flags = shingles.groupBy("group", "shingle").agg(
        (F.min("root") < F.max("root")).alias("is_common")
    )
    common = lookup(
        shingles, materialize(shingle_flags.filter("is_common")), ["group", "shingle"]
    )
    common_counts = common.groupBy("group", "doc_id").count()
    min_sizes = members.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    with_sizes = members.withColumn("n_beyond", size("beyond_anchor")).drop(
        "beyond_anchor"
    )
    with_counts = lookup(with_sizes, common_counts, ["group", "doc_id"], "left")
    n_exclusive = col("n_beyond") - coalesce("count", lit(0))
    max_intersection = col("n_shingles") - n_exclusive
    min_union = greatest(max_intersection, "smallest") + n_exclusive
    candidates = lookup(with_counts, min_sizes, ["group"]).filter(
        rule.links(max_intersection, min_union)
    )
    return candidates.select("group", "doc_id", "n_shingles", "root", "gathered")


def _screen(
    member_signatures: DataFrame,
    members: DataFrame,
    rule: SimilarityRule,
    block_size: int,
) -> DataFrame:
    """Return members with a candidate match, once for each tile (block pair) where they have one.

    Members outside the anchor's component fill a group's first blocks and are compared with all
    others. Those inside it (``gathered``) start a new bucket, since they need not be compared with
    each other.
    """

    def screen_bucket_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        group, *bucket_pair = (scalar.as_py() for scalar in key)
        block_ids = rows["block"].to_numpy()
        blocks = {
            block_id: rows.filter(block_ids == block_id)
            for block_id in np.unique(block_ids)
        }
        signatures = {
            block_id: _read_signatures(block) for block_id, block in blocks.items()
        }
        candidates = set()
        for tile in combinations_with_replacement(blocks, 2):
            if [block_id // _BLOCKS_PER_BUCKET for block_id in tile] == bucket_pair:
                for block_id, indices in zip(
                    tile, find_candidates(*map(signatures.get, tile), rule)
                ):
                    ids = blocks[block_id]["doc_id"].to_numpy()[indices]
                    candidates.update((group, *tile, doc_id) for doc_id in ids)
        columns = np.array(list(candidates), np.int64).reshape(-1, 4).T
        return pa.table(list(columns), names=["group", "low", "high", "doc_id"])

    is_anchored = col("gathered")
    n_unanchored_blocks = col("n_loose")
    n_anchored_blocks = col("n_gathered")
    block_counts = members.groupBy("group").agg(
        _n_blocks(block_size, ~is_anchored).alias("n_loose"),
        _n_blocks(block_size, is_anchored).alias("n_gathered"),
        (F.min("root") < F.max("root")).alias("is_mixed"),
    )
    n_unanchored_buckets, n_anchored_buckets = (
        ceil(n / _BLOCKS_PER_BUCKET) for n in (n_unanchored_blocks, n_anchored_blocks)
    )
    anchored_block = n_unanchored_buckets * _BLOCKS_PER_BUCKET + _hash_block_id(
        n_anchored_blocks
    )
    block = when(is_anchored, anchored_block).otherwise(
        _hash_block_id(n_unanchored_blocks)
    )
    assigned = lookup(
        member_signatures, block_counts.filter("is_mixed"), ["group"]
    ).withColumn("block", block)

    bucket = floor(col("block") / _BLOCKS_PER_BUCKET)
    n_partners = n_unanchored_buckets + when(is_anchored, 0).otherwise(
        n_anchored_buckets
    )
    paired = assigned.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    pair_keys = {"low": least(bucket, "partner"), "high": greatest(bucket, "partner")}
    by_bucket_pair = paired.withColumns(pair_keys).groupBy("group", *pair_keys)
    return by_bucket_pair.applyInArrow(
        screen_bucket_pair, "group long, low long, high long, doc_id long"
    )


def _read_signatures(block: pa.Table) -> SetSignatures:
    def split_list_column(name: str) -> list[np.ndarray]:
        values, offsets = from_list_array(block[name])
        return np.split(values, offsets[1:-1])

    sizes = block["n_shingles"].to_numpy()
    roots = block["root"].to_numpy()
    return SetSignatures(
        sizes, split_list_column("sketch"), split_list_column("parities"), roots
    )


def _link_in_tiles(candidates: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Verify the candidates in each tile and return a spanning forest of the matches as edges."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        roots = union_similar_sets(
            shingle_sets_from_column(tile["text"], rule.shingle_words), ids, rule
        )
        return pa.table({"doc_id": ids, "root": roots}).filter(ids != roots)

    tiles = candidates.groupBy("group", "low", "high")
    return tiles.applyInArrow(link_tile, "doc_id long, root long")


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the ``smallest`` node in its component."""
    edges = edges.filter(col("doc_id") != col("root"))
    nodes = edges.select(explode(array("doc_id", "root")).alias("node")).distinct()
    labelled = materialize(connected_components(nodes, "node", edges))
    min_nodes = labelled.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup(labelled, min_nodes, ["component"]).drop("component")
