"""Tests for sharding against the optimal contiguous partitioning found by exhaustive search."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from navloom.llm import sharding
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import edge_case_rows, documents, random_text


def optimal_max_shard_size(sizes, n_shards):
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.maximum(
            best[None, :], np.abs(prefix_sums[:, None] - prefix_sums[None, :])
        ).min(axis=1)
    return best[-1]


@pytest.mark.parametrize(
    ("n_shards", "key_bits", "hot_size"),
    [(1, 63, 1), (7, 63, 1), (16, 20, 1), (16, 45, 400_000)],
)
def test_plan_minimises_max_shard_size(
    spark, monkeypatch, n_shards, key_bits, hot_size
):
    monkeypatch.setattr(sharding, "_RUNS_PER_ROUND", 40)
    rng = random.Random(key_bits)
    keys = [rng.randrange(-(2**key_bits), 2**key_bits) for _ in range(1500)]
    rows = [
        (rng.choice(keys), int(rng.lognormvariate(5, 1.2)) + 1) for _ in range(3000)
    ]
    rows.append((keys[0], hot_size))
    plan = sharding.plan_shards(
        make_df(spark, "key bigint, size bigint", rows), n_shards
    )

    key_sizes, shard_sizes = Counter(), Counter()
    for key, size in rows:
        key_sizes[key] += size
        shard_sizes[bisect.bisect_right(plan.first_keys, key)] += size
    optimal_size = optimal_max_shard_size(
        [key_sizes[key] for key in sorted(key_sizes)], n_shards
    )
    assert plan.capacity == max(shard_sizes.values()) == optimal_size
    assert sorted(shard_sizes) == list(range(n_shards))


def test_assigns_slot_to_every_row_and_colocates_duplicate_texts(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    rows = edge_case_rows() + [
        (100 + n, random_text(rng, 40) if n % 3 else "hot") for n in range(900)
    ]
    docs_df = documents(spark, rows)
    manifest = sharding.shard_documents(docs_df, 6).collect()

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assert_rows_equal([row[:3] for row in manifest], expected)
    slots_by_shard = defaultdict(list)
    positions_by_crc = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        positions_by_crc[row.text_crc32].append(row.shard * 10_000 + row.slot)
    assert {shard: sorted(slots) for shard, slots in slots_by_shard.items()} == {
        shard: list(range(len(slots_by_shard[shard]))) for shard in range(6)
    }
    assert all(
        max(group) - min(group) + 1 == len(group) for group in positions_by_crc.values()
    )

    sharding.write_shards(docs_df, str(tmp_path / "shards"), 6)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert_rows_equal(written_df, [(row.doc_id, row.shard) for row in manifest])


def test_fewer_groups_than_shards_leaves_shards_empty(spark):
    assert not sharding.shard_documents(documents(spark, [])).collect()
    manifest_df = sharding.shard_documents(documents(spark, [(2, None), (1, "")]))
    assert_rows_equal(manifest_df, [(1, 1, 0, 0, 0), (2, 1, 0, 0, 1)])
    with pytest.raises(ValueError, match="at least one"):
        sharding.shard_documents(documents(spark, []), 0)
