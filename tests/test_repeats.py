"""Test that large tables are deduplicated correctly without a full shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import xxhash64

from navloom.operators import dedup
from navloom.operators.screening import split_by_bloom_filter
from tests.building import make_df
from tests.comparing import shuffle_metrics

TRANSACTION_QUERIES = [
    "approx_investor_reach",
    "category_flows_vs_industry",
    "clean_transactions",
    "fund_monthly_flows",
    "investor_segments",
    "transaction_type_share",
]


@pytest.mark.parametrize("n_words", [1, 4096])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, n_words):
    hashes = spark.range(0, 2000, 10).select(xxhash64("id").alias("hash"))
    splits = split_by_bloom_filter(spark.range(2000), xxhash64("id"), hashes, n_words)
    candidates, rejected = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidates + rejected) == list(range(2000)) and all(
        i % 10 for i in rejected
    )


def test_shuffles_full_rows_only_for_duplicate_candidates(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 4000)
    df = spark.range(10_000).selectExpr("id % 9900 AS key", "repeat('x', 400) AS text")
    assert (
        sum(shuffle_metrics(dedup.deduplicate_rows(df, ["key"]), "dataSize"))
        < 10_000 * 40
    )


def test_deduplication_compares_all_columns(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 4)
    rows = [
        ("a", 0.0),
        ("a", -0.0),
        ("a", 1.0),
        ("b", -0.0),
        (None, None),
        (None, None),
    ]
    df = make_df(spark, "key string, value double", rows)
    result = dedup.deduplicate_rows(df, ["key"])
    assert sorted(map(repr, result.collect())) == sorted(
        map(repr, df.distinct().collect())
    )
