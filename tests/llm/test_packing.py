"""Tests that packing keeps each token exactly once, needs little padding and balances cost."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from navloom.llm.packing import (
    assemble_sequences,
    pack_balanced,
    pack_documents,
    training_cost,
)
from navloom.llm.queries import PACKING_VOCABULARY
from navloom.llm.word_cache import vocabulary_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import edge_case_rows, documents, random_text


def reference_balanced_packing(lengths, capacity, width):
    n_sequences = -(-sum(lengths) // capacity)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    remaining = list(lengths)
    segments = []
    while any(remaining):
        document = remaining.index(max(remaining))
        candidates = [
            i for i in range(n_sequences) if used[i] + remaining[document] <= capacity
        ]
        sequence = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else used.index(min(used))
        )
        length = min(remaining[document], capacity - used[sequence])
        start = lengths[document] - remaining[document]
        segments.append((document, start, length, sequence, used[sequence]))
        used[sequence] += length
        costs[sequence] += training_cost(length, width)
        remaining[document] -= length
    return segments


@given(st.lists(st.integers(1, 70), max_size=40))
def test_assigns_document_to_lowest_cost_sequence_with_capacity(lengths):
    assert pack_balanced(lengths, 32, 2) == reference_balanced_packing(lengths, 32, 2)


def test_balances_cost_better_than_naive_concatenation():
    rng = random.Random(2)
    lengths = [rng.randint(10, 1000) for _ in range(800)]
    balanced_costs, naive_costs = Counter(), Counter()
    for segment in pack_balanced(lengths, 2048, 64):
        balanced_costs[segment.sequence] += training_cost(segment.length, 64)
    boundaries = sorted({*np.cumsum(lengths).tolist(), *range(0, sum(lengths), 2048)})
    for start, end in zip(boundaries, boundaries[1:]):
        naive_costs[start // 2048] += training_cost(end - start, 64)
    del naive_costs[max(naive_costs)]
    assert max(balanced_costs.values()) < max(naive_costs.values())
    assert (
        statistics.stdev(balanced_costs.values())
        < statistics.stdev(naive_costs.values()) / 2
    )


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_preserves_all_tokens_of_edge_case_rows(spark, vocabulary):
    rng = random.Random(3)
    # Synthetic accents, final sigmas, contractions and a special token to stress word splitting.
    fragments = [
        *"aΣİ.,'1 \n\t\x85\xa0 ",
        "\u0301",
        "'s",
        "<|endoftext|>",
        " ΟΔΟΣ",
        "ß",
    ]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=40))) for n in range(300)
    ]
    path = vocabulary_path(vocabulary)
    packed_df = pack_documents(
        documents(spark, rows), path, sequence_length=256, pool_bytes=200_000
    )
    segments = packed_df.collect()

    encode = Tokenizer.from_file(path).encode
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        ids = np.frombuffer(segment.token_ids, "<u4").tolist()
        indexed_tokens = enumerate(ids, segment.start)
        actual.update(
            (segment.doc_id, segment.doc_tokens, *token) for token in indexed_tokens
        )
        assert (segment.offset, segment.length) == (
            sequence_lengths[segment.sequence_id],
            len(ids),
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert actual == expected
    assert max(sequence_lengths.values()) == 256
    assert 256 * len(sequence_lengths) - sum(sequence_lengths.values()) < 4 * 256


def test_sequences_are_padded_and_independent_of_partitioning(spark):
    rng = random.Random(4)
    docs_df = documents(
        spark,
        [(doc_id, random_text(rng, rng.choice([5, 5, 30]))) for doc_id in range(60)],
    )
    path = vocabulary_path(PACKING_VOCABULARY)
    single_partition_df, multi_partition_df = (
        pack_documents(df, path, sequence_length=64, pool_bytes=20_000)
        for df in (docs_df.coalesce(1), docs_df.repartition(5))
    )
    assert_rows_equal(single_partition_df, multi_partition_df)
    for sequence in assemble_sequences(
        single_partition_df, 64, pad_id=70_000
    ).collect():
        is_padding = np.frombuffer(sequence.token_ids, "<u4") == 70_000
        assert is_padding.tolist() == [i >= sum(sequence.lengths) for i in range(64)]
    assert not pack_documents(documents(spark, []), path).collect()


def test_packing_pool_in_chunks_is_independent_of_input_order(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("navloom.llm.packing._MAX_OVERFILL", 0.001)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = random.Random(25)
    rows = [(doc_id, random_text(rng, rng.randint(5, 200))) for doc_id in range(200)]
    path = vocabulary_path(PACKING_VOCABULARY)
    assert_rows_equal(
        *(pack_documents(documents(spark, data), path) for data in (rows, rows[::-1]))
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    rng = random.Random(28)
    rows = [(7, random_text(rng, 20))] * 3001 + [
        (doc_id, random_text(rng, 20)) for doc_id in range(100, 600)
    ]
    path = vocabulary_path(PACKING_VOCABULARY)
    first_segments_df = pack_documents(
        documents(spark, rows), path, pool_bytes=20_000
    ).filter("start = 0")
    assignments = first_segments_df.selectExpr(
        "doc_id", "spark_partition_id()"
    ).collect()
    assert Counter(doc_id for doc_id, _ in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values())
        < len(rows) / 4
    )
