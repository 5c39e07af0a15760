"""Test that label counts use bounded partition sizes for skewed and high-cardinality data."""

from __future__ import annotations

import re

import pytest

from navloom.analytics import charts
from navloom.operators import grouping
from navloom.plans.statements import statement
from navloom.scratch import materialize
from tests.building import make_df, transactions
from tests.comparing import assert_rows_equal, explain_plan, shuffle_metrics


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(grouping, "GROUPED_ROWS", 500)


def pre_aggregation_partition_count(plan):
    """Return the partition count of the shuffle before any aggregation, or None if absent."""
    match = re.search(r"hashpartitioning\(.*, (\d+)\)", plan.rpartition("Aggregate")[2])
    return match and int(match[1])


@pytest.mark.parametrize("n_rows", [0, 2000])
def test_row_count_estimate_does_not_affect_counts(spark, n_rows):
    keys = [("a", None), (None, "a"), (None, None), ("", ""), ("a", "ā"), ("A ", "ā")]
    labels_df = make_df(spark, "field string, value string", keys * 150).coalesce(1)
    assert_rows_equal(
        grouping.count_distinct_rows(labels_df, n_rows, "n"),
        [(*key, 150) for key in keys],
    )
    assert_rows_equal(
        grouping.count_distinct_rows(labels_df.filter("field = 'b'"), n_rows, "n"), []
    )


def test_hot_key_is_shuffled_once_per_batch(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})
    monkeypatch.setattr(grouping, "GROUPED_ROWS", 50_000)
    labels_df = spark.range(200_000, numPartitions=2).selectExpr(
        "if(id = 0, 'rare', 'hot') AS label"
    )
    counts_df = grouping.count_distinct_rows(labels_df, 200_000, "n")
    assert shuffle_metrics(counts_df) == [21]
    assert_rows_equal(counts_df, [("hot", 199_999), ("rare", 1)])


@pytest.fixture
def counting_plans(monkeypatch):
    """Capture the query plans of the counts that the charts materialize."""

    def materialize_spy(counts_df):
        plans.append(explain_plan(counts_df))
        return materialize(counts_df)

    plans = []
    monkeypatch.setattr(charts, "materialize", materialize_spy)
    return plans


def test_transaction_type_share_sizes_partitions_by_row_count(spark, counting_plans):
    rare_types = list(map(str, range(400)))
    txn_types = [*rare_types, *["SIP"] * 600, *[None] * 100]
    transactions_df = transactions(
        spark, [{"transaction_type": txn_type} for txn_type in txn_types]
    )
    shares_df = charts.transaction_type_share(transactions_df)
    assert pre_aggregation_partition_count(*counting_plans) == 3
    assert_rows_equal(
        shares_df,
        [("SIP", 600, 60.0), *((txn_type, 1, 0.1) for txn_type in rare_types)],
    )
