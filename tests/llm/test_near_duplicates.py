"""Tests for near-duplicate clustering against brute-force comparison of synthetic texts."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest

from navloom.llm import near_duplicates, shingles
from navloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_rows_equal, assert_scalable
from tests.llm.corpus import edge_case_rows, documents


def brute_force_near_duplicates(rows, similarity):
    def shingle_set(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = {
        doc_id: shingle_set(text) for doc_id, text in rows if doc_id is not None
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        n_shared = len(left_set & right_set)
        if n_shared and Fraction(n_shared, len(left_set | right_set)) >= Fraction(
            str(similarity)
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    min_ids = {doc_id: min(members) for doc_id, members in components.items()} | {
        None: None
    }
    return [
        (doc_id, len(shingle_set(text)), min_ids[doc_id], doc_id == min_ids[doc_id])
        for doc_id, text in rows
    ]


def random_words(rng, n_words):
    return [f"w{rng.getrandbits(40)}" for _ in range(n_words)]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        (words[i],) = random_words(rng, 1)
    return words


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("similarity", "options"),
    [(0.85, {}), (0.8, {"block_size": 6, "max_broadcast": 0})],
    ids=["one block a group", "many tiles and no broadcast"],
)
def test_matches_brute_force_on_clusters_chains_and_boilerplate(
    spark, similarity, options
):
    rng = random.Random(8)
    base = random_words(rng, 120)
    boilerplate = random_words(rng, 90)
    long_text = random_words(rng, 500)
    texts = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(120)]
    texts += [apply_random_edits(rng, rng.choice(texts), 1) for _ in range(60)]
    texts += [boilerplate + random_words(rng, rng.randrange(70)) for _ in range(80)]
    texts += [long_text[start : start + 100] for start in range(0, 400, 7)]
    for length in (6, 12, 40, 300, 3000):
        original = random_words(rng, length)
        texts += [
            original,
            *(
                apply_random_edits(rng, original, length // divisor)
                for divisor in (30, 50, 70)
            ),
        ]
    rows = assign_random_ids(rng, texts)
    result_df = find_near_duplicates(
        documents(spark, rows), similarity=similarity, **options
    )
    assert_scalable(result_df)
    assert_rows_equal(result_df, brute_force_near_duplicates(rows, similarity))


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(9)
    texts = []
    for n_shingles in (20, 100, 2000) * 20:
        for shortfall in (0, 1):
            original = random_words(rng, n_shingles + 4)
            texts += [original, original[: n_shingles * 85 // 100 + 4 - shortfall]]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = find_near_duplicates(documents(spark, rows), similarity=0.85)
    assert_rows_equal(
        result_df.filter("NOT kept").select("doc_id"),
        [(doc_id,) for doc_id in range(1, 240, 4)],
    )


@pytest.fixture
def traffic(monkeypatch):
    """Record the input row count of each comparison and the unclustered rows per screened group."""
    counts = SimpleNamespace(n_texts=[], n_loose=[])

    def spy_on(name, callback):
        original = getattr(near_duplicates, name)

        def wrapper(df, *args):
            callback(df)
            return original(df, *args)

        monkeypatch.setattr(near_duplicates, name, wrapper)

    def record_unclustered(df):
        sizes_df = df.filter("NOT gathered").groupBy("group").count()
        counts.n_loose += [size for _, size in sizes_df.collect()]

    spy_on("_screen", record_unclustered)
    for name in ("_link_within_blocks", "_link_in_tiles"):
        spy_on(name, lambda df: counts.n_texts.append(df.count()))
    return counts


def templated_pages(n_pages):
    """Generate pages from 6 of 40 shared paragraphs. Every 50th page is an edited copy."""
    rng = random.Random(21)
    paragraphs = [random_words(rng, 30) for _ in range(40)]
    pages = []
    for page_number in range(1, n_pages + 1):
        page = [word for paragraph in rng.sample(paragraphs, 6) for word in paragraph]
        pages.append(
            page
            if page_number % 50
            else apply_random_edits(rng, rng.choice(pages), rng.randint(1, 5))
        )
    return list(enumerate(map(" ".join, pages)))


def test_compared_rows_scale_linearly_with_templated_pages(spark, traffic):
    row_counts = []
    for n_pages in (2000, 4000, 8000):
        traffic.n_texts.clear()
        rows = templated_pages(n_pages)
        result_df = find_near_duplicates(documents(spark, rows), block_size=128)
        row_counts.append(sum(traffic.n_texts))
        if n_pages == 2000:
            assert_rows_equal(result_df, brute_force_near_duplicates(rows, 0.8))
    assert row_counts[1] < 2.3 * row_counts[0] and row_counts[2] < 2.3 * row_counts[1]
    # A page lands in at most one oversized group for each of its six paragraphs, and is rarely
    # a candidate after screening.
    assert row_counts[2] < 7 * 8000


def test_finds_matches_across_screening_partitions(spark):
    rng = random.Random(22)
    paragraphs = [random_words(rng, 40) for _ in range(7)]
    rows = assign_random_ids(
        rng, [sum(rng.sample(paragraphs, 4), []) for _ in range(260)]
    )
    result_df = find_near_duplicates(
        documents(spark, rows), similarity=0.9, block_size=2
    )
    assert_rows_equal(result_df, brute_force_near_duplicates(rows, 0.9))


def test_parity_distance_is_tight_lower_bound_on_symmetric_difference():
    rng = np.random.default_rng(4)
    exact_total = 0
    estimated_total = 0
    for size in rng.integers(1, 700, 300):
        values = rng.integers(-(2**63), 2**63, size)
        left, right = values[: size - size // 5], values[size // 20 :]
        bitmaps = [[shingles.parity_bitmap(hashes)] for hashes in (left, right)]
        indices = np.array([0])
        (distance,) = shingles._parity_distances(
            bitmaps[0], indices, bitmaps[1], indices
        )
        assert distance <= len(set(left) ^ set(right))
        exact_total = exact_total + len(set(left) ^ set(right))
        estimated_total = estimated_total + distance
    assert estimated_total > 0.9 * exact_total


def test_variants_of_one_template_need_no_cross_block_comparisons(spark, traffic):
    rng = random.Random(10)
    template = random_words(rng, 104)
    rows = [
        (doc_id, " ".join(template + random_words(rng, doc_id % 50)))
        for doc_id in range(3000)
    ]
    result_df = find_near_duplicates(documents(spark, rows), block_size=64)
    expected = [(doc_id, 0 if doc_id % 50 <= 25 else doc_id) for doc_id in range(3000)]
    assert_rows_equal(result_df.select("doc_id", "component_id"), expected)
    assert not sum(traffic.n_loose)


def test_large_similar_clusters_need_no_cross_block_comparisons(spark, traffic):
    rng = random.Random(14)
    common_prefix = random_words(rng, 160)
    templates = [common_prefix + random_words(rng, 40) for _ in range(3)]
    rows = [
        (doc_id, " ".join(templates[doc_id % 3] + random_words(rng, 2)))
        for doc_id in range(1500)
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), similarity=0.85, block_size=64
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id"),
        [(doc_id, doc_id % 3) for doc_id in range(1500)],
    )
    assert not sum(traffic.n_loose)


def test_deduplicates_edge_case_rows(spark):
    rows = edge_case_rows()
    docs_df = documents(spark, rows).select("slot", "text", "doc_id", "kept")
    expected = brute_force_near_duplicates(rows, 0.8)
    assert_rows_equal(find_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_rows = {row for row, (*_, is_kept) in zip(rows, expected) if is_kept}
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected_rows)
    assert not drop_near_duplicates(documents(spark, [])).collect()


def test_sketch_hits_count_shared_values_in_bottom_k_of_union():
    rng = random.Random(11)
    for _ in range(200):
        left, right = (
            sorted(rng.sample(range(30), rng.randint(1, 20))) for _ in range(2)
        )
        padded = np.array([(right + [99] * 8)[:8]])
        expected = len({*sorted({*left, *right})[:8]} & {*left} & {*right})
        assert shingles._union_sketch_hits(np.array(left[:8]), padded) == [expected]


@pytest.mark.parametrize("similarity", [0, 1.5, 0.05])
def test_rejects_similarity_threshold_unsupported_by_sketches(spark, similarity):
    with pytest.raises(ValueError, match="similarity"):
        find_near_duplicates(documents(spark, []), similarity=similarity)
