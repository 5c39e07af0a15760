"""Test that high-cardinality aggregations run after a shuffle, on partitions of bounded size."""

from __future__ import annotations

import re

from navloom.analytics.cleaning import first_prices
from navloom.analytics.flows import fund_monthly_flows
from navloom.models import segments
from navloom.operators import grouping
from navloom.scratch import materialize
from navloom.sources.datasets import NAV
from tests.building import make_df, january, transactions
from tests.comparing import assert_rows_equal, explain_plan


def test_monthly_investor_count_sizes_partitions_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(grouping, "GROUPED_ROWS", 5)
    investors = [None, *(f"I{i}" for i in range(11))]
    rows = [
        (investor, january(day), "100", "SIP", 5.0)
        for investor in investors
        for day in (1, 2)
    ]
    flows_df = fund_monthly_flows(transactions(spark, rows))
    pre_aggregation_plan = explain_plan(flows_df).rpartition("Aggregate")[2]
    assert re.search(r"Exchange hashpartitioning\(.*, 5\)", pre_aggregation_plan)
    assert_rows_equal(flows_df, [("100", "2024-01", 120.0, 0.0, 0.0, 120.0, 120.0, 11)])


def test_price_deduplication_sizes_partitions_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(grouping, "GROUPED_ROWS", 5)
    rows = [
        (line_no, "100", january(line_no % 12 + 1), float(line_no))
        for line_no in range(24)
    ]
    funds_df = make_df(spark, "amfi_code string", [("100",)])
    deduplicated_df = first_prices(
        make_df(spark, NAV.raw_columns, rows[::-1]), funds_df
    )
    pre_aggregation_plan = explain_plan(deduplicated_df).rpartition("partial_min_by")[2]
    assert re.search(
        r"Exchange hashpartitioning\(amfi_code.*date.*, 5\)", pre_aggregation_plan
    )
    assert_rows_equal(deduplicated_df.select(*NAV.raw_columns), rows[:12])


def test_segment_holdings_aggregation_sizes_partitions_by_row_count(spark, monkeypatch):
    def materialize_spy(investors_df):
        plans.append(explain_plan(investors_df))
        return materialize(investors_df)

    plans = []
    monkeypatch.setattr(grouping, "GROUPED_ROWS", 5)
    monkeypatch.setattr(segments, "materialize", materialize_spy)
    rows = [
        (f"I{day % 2}", january(day), str(day % 3), "SIP", 5.0) for day in range(1, 25)
    ]
    segments_df = segments.investor_segments(transactions(spark, rows))
    pre_aggregation_plan = plans[0].rpartition("Aggregate")[2]
    assert re.search(r"Exchange hashpartitioning\(.*, 5\)", pre_aggregation_plan)
    assert_rows_equal(
        segments_df, [(investor, 60.0, 0.0, 0.0, 3, 0) for investor in ("I0", "I1")]
    )
