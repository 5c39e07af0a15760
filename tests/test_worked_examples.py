"""Test small hand-computed examples covering ties, nulls and boundary values."""

from __future__ import annotations

import math
from datetime import date

from navloom.analytics import charts, flows, investors, performance
from navloom.analytics.backtest import sip_backtest
from navloom.analytics.cleaning import clean_tables
from navloom.jobs import dashboard
from navloom.sources.datasets import (
    AUM,
    BENCHMARKS,
    CATEGORY_FLOWS,
    FOLIOS,
    FUNDS,
    HOLDINGS,
    NAV,
    PERFORMANCE,
    SIP_INDUSTRY,
    TRANSACTIONS,
    Tables,
)
from tests.building import make_df, january, nav_from_returns, transactions, weekdays
from tests.comparing import assert_rows_equal, collect_rows

POSITIONS_SCHEMA = "investor_id string, amfi_code string, value_inr double"
BENCHMARKS_SCHEMA = "index_name string, date date, close_value double"


def make_raw_tables(spark, dataset_rows):
    return Tables(
        lambda dataset: make_df(
            spark, dataset.raw_columns, dataset_rows.get(dataset, [])
        )
    )


def test_sip_inflow_trend_sorts_lexicographically_and_keeps_duplicates_and_nulls(spark):
    rows = [
        ("2024-10", 5.0),
        ("", 1.0),
        ("2024-9", math.nan),
        ("2024-10", 5.0),
        ("2023-12", 0.125),
    ]
    cleaned = clean_tables(make_raw_tables(spark, {SIP_INDUSTRY: rows})).sip_industry
    assert collect_rows(charts.sip_inflow_trend(cleaned)) == [
        ("2023-12", 0.125),
        ("2024-10", 5.0),
        ("2024-10", 5.0),
        ("2024-9", None),
        (None, 1.0),
    ]


def test_universe_summary_counts_distinct_names_and_ignores_nulls(spark):
    fund_rows = [("H", "Debt", "Gilt"), ("H", "Debt", "Liquid"), (None, "Equity", None)]
    funds = make_df(
        spark, "fund_house string, category string, sub_category string", fund_rows
    )
    metric_rows = [
        {
            "expense_ratio_pct": 1.0,
            "sharpe_ratio": -1.0,
            "beta": 0.5,
            "return_5yr_pct": 12.0,
        },
        {"expense_ratio_pct": 2.0, "sharpe_ratio": 1.0, "return_5yr_pct": 12.0},
        {"expense_ratio_pct": 0.0, "return_5yr_pct": 0.0},
    ]
    summary = charts.universe_summary(
        funds, make_df(spark, PERFORMANCE.columns, metric_rows)
    )
    assert_rows_equal(summary, [(3, 1, 2, 2, 1.0, 0.0, 0.5, None, 12.0, 0.0)])


def test_dashboard_folio_counts_sort_by_month_and_keep_duplicates_and_nulls(spark):
    rows = [("2024-01", 0.0), ("2023-12", None), (None, 3.0), ("2024-01", 0.0)]
    tables = clean_tables(make_raw_tables(spark, {FOLIOS: rows}))
    counts = collect_rows(dashboard._industry_overview(tables)["folio_counts"]())
    assert [row[:2] for row in counts] == [rows[2], rows[1], rows[0], rows[3]]


def test_sip_growth_looks_back_exactly_twelve_months(spark):
    schema = "state string, transaction_date date, transaction_type string, amount_inr double"
    rows = [
        ("Goa", date(2023, 1, 31), "SIP", 100.0),
        ("Goa", date(2024, 1, 1), "SIP", 75.0),
        ("Goa", date(2024, 1, 31), "SIP", 75.0),
        ("Goa", date(2024, 1, 5), "Lumpsum", 900.0),
        ("Goa", date(2024, 2, 1), "SIP", 10.0),
        ("Goa", None, "SIP", 900.0),
        (None, date(2023, 1, 9), "SIP", 40.0),
        (None, date(2024, 1, 9), "SIP", 40.0),
    ]
    industry_rows = [
        ("2024-01", 10.0),
        ("2024-01", 20.0),
        ("2024-01", None),
        ("2025-01", 5.0),
    ]
    industry = make_df(spark, "month string, yoy_growth_pct double", industry_rows)
    assert_rows_equal(
        flows.sip_growth_vs_industry(make_df(spark, schema, rows), industry),
        [
            ("Goa", "2023-01", 100.0, None, None),
            ("Goa", "2024-01", 150.0, 50.0, 15.0),
            ("Goa", "2024-02", 10.0, None, None),
            (None, "2023-01", 40.0, None, None),
            (None, "2024-01", 40.0, 0.0, 15.0),
        ],
    )


def test_category_flows_keep_unmatched_months_from_both_sides(spark):
    fund_rows = [("A", "Gilt"), ("B", "Gilt"), ("C", None)]
    funds = make_df(spark, "amfi_code string, sub_category string", fund_rows)
    # January's purchase and redemption net to zero, and switches do not count as cash flow.
    rows = [
        ("i", january(1), "A", "SIP", 1e7),
        ("i", january(31), "B", "Redemption", 1e7),
        ("i", january(32), "B", "Lumpsum", 5e6),
        ("i", january(32), "B", "Switch-In", 9e7),
        ("i", january(32), "C", "SIP", 9e7),
        ("i", None, "A", "SIP", 9e7),
    ]
    industry_rows = [("2024-01", "Gilt", 2.0)] * 2 + [
        ("2024-03", "Gilt", -1.0),
        ("2024-01", None, 9.0),
    ]
    industry = make_df(spark, CATEGORY_FLOWS.columns, industry_rows)
    assert_rows_equal(
        flows.category_flows_vs_industry(transactions(spark, rows), funds, industry),
        [
            ("2024-01", "Gilt", 0.0, 4.0),
            ("2024-02", "Gilt", 0.5, None),
            ("2024-03", "Gilt", None, -1.0),
        ],
    )


def test_performance_persistence_counts_quartile_transitions(spark):
    year_ends = [date(2021, 12, 31), date(2022, 12, 30), date(2023, 12, 29)]
    # B and C tie in the second year (average rank 2.5 of 4). E has no peer group, so is unranked.
    prices = {
        "A": [1, 8, 8],
        "B": [1, 4, 8],
        "C": [1, 2, 4],
        "D": [1, 1, 4],
        "E": [1, 9, 1],
    }
    rows = [(code, *point) for code in prices for point in zip(year_ends, prices[code])]
    nav = make_df(spark, NAV.columns, rows)
    funds = make_df(
        spark, "amfi_code string, sub_category string", zip(prices, [*"xxxx", None])
    )
    assert_rows_equal(
        performance.performance_persistence(nav, funds),
        [
            (2023, before, after, 1, 100.0)
            for before, after in ((1, 4), (2, 2), (3, 2), (4, 1))
        ],
    )


def test_capture_ratios_exclude_flat_days_and_require_min_days(spark):
    nav = nav_from_returns(spark, {"A": [50.0, 7.0, -10.0, 30.0]})
    closes = [("NIFTY100", *point) for point in zip(weekdays(5), [1, 2, 2, 1, 2])]
    funds = make_df(spark, FUNDS.columns, [("A",)])
    ratios = performance.capture_ratios(
        nav, make_df(spark, BENCHMARKS_SCHEMA, closes), funds, min_days=2
    )
    assert_rows_equal(ratios, [("A", "NIFTY100", 2, 40.0, 1, None)])


def test_trailing_returns_look_back_by_calendar_months(spark):
    rows = [
        ("A", date(2021, 1, 29), 1.0),
        ("A", january(-2), 16.0),
        ("A", january(31), None),
    ]
    for code, price in (("A", 8.0), ("B", 8.0), ("C", 2.0), ("D", 40.0)):
        rows += zip(
            code * 3, (date(2023, 1, 31), january(2), january(30)), (4.0, 99.0, price)
        )
    funds = make_df(
        spark, "amfi_code string, sub_category string", zip("ABCD", [*"xxx", None])
    )
    returns = performance.trailing_returns(make_df(spark, NAV.columns, rows), funds)
    assert_rows_equal(
        returns.filter("month = '2024-01'").drop("month"),
        [
            ("A", 8.0, -50.0, 100.0, 100.0, 2.5 / 3),
            ("B", 8.0, None, 100.0, None, 2.5 / 3),
            ("C", 2.0, None, -50.0, None, 1 / 3),
            ("D", 40.0, None, 900.0, None, None),
        ],
    )


def test_cohort_retention_counts_monthly_active_investors(spark):
    rows = [("a", 31, "SIP"), ("a", 31, "SIP"), ("a", 61, "SIP"), ("b", 1, "Lumpsum")]
    rows += [("b", 61, "SIP"), ("c", 32, "SIP"), ("c", None, "SIP"), (None, 1, "SIP")]
    txn_df = transactions(
        spark,
        [
            (investor, day and january(day), "F", txn_type)
            for investor, day, txn_type in rows
        ],
    )
    assert_rows_equal(
        investors.cohort_retention(txn_df),
        [
            ("2024-01", 0, 2, 1, 50.0),
            ("2024-01", 2, 2, 2, 100.0),
            ("2024-02", 0, 1, 1, 100.0),
        ],
    )


def test_at_risk_segment_comes_from_latest_dated_instalment(spark):
    rows = [("a", 1, "Assam"), ("a", 36, "Kerala"), ("a", 36, "Goa"), ("a", 36, None)]
    rows += [("b", 1, "Assam"), ("b", 37, "Goa"), ("b", None, "Bihar")]
    rows += [("c", 1, "Goa"), ("c", 2, None)]
    txn_rows = [
        (investor, day and january(day), "F", "SIP", 1.0, state)
        for investor, day, state in rows
    ]
    segments = investors.at_risk_by_segment(
        transactions(spark, txn_rows), ["state"], min_sips=2
    )
    assert_rows_equal(
        segments, [("state", "Goa", 2, 1, 50.0), ("state", None, 1, 0, 0.0)]
    )


def test_cube_distinguishes_null_values_from_rollup_totals(spark):
    rows = [("a", 1, 1.0, "Goa"), ("a", 0, 1.0, None), (None, 1, 4.0, None)]
    txn_rows = [
        (investor, january(day), "F", "SIP", amount, state)
        for investor, day, amount, state in rows
    ]
    cube = flows.transaction_cube(transactions(spark, txn_rows)).drop(
        "age_group", "transaction_type"
    )
    assert_rows_equal(
        cube.filter("rolled_up IN (7, 11, 15)"),
        [
            (7, 2023, None, 1, 1.0, 1),
            (7, 2024, None, 2, 5.0, 1),
            (11, None, "Goa", 1, 1.0, 1),
            (11, None, None, 2, 5.0, 1),
            (15, None, None, 3, 6.0, 1),
        ],
    )


def test_house_aum_growth_is_relative_to_previous_positive_aum(spark):
    reports = [
        ("a", 1, 2.0),
        ("a", 2, 0.0),
        ("a", 3, 4.0),
        ("b", 3, 4.0),
        ("c", 3, 2.0),
    ]
    reports += [(None, 3, 9.0), ("d", 3, None)]
    rows = [(house, january(day), assets) for house, day, assets in reports]
    aum = make_df(spark, "fund_house string, date date, aum_crore double", rows)
    assert_rows_equal(
        flows.house_aum_growth(aum),
        [
            ("a", january(1), 2.0, None, None, 100.0, 1),
            ("a", january(3), 4.0, january(1), 100.0, 40.0, 1),
            ("b", january(3), 4.0, None, None, 40.0, 1),
            ("c", january(3), 2.0, None, None, 20.0, 3),
        ],
    )


def test_sip_backtest_compares_sip_with_lump_sum_and_benchmark(spark):
    prices = [(1, None), (2, 1.0), (3, 9.0), (32, 4.0), (61, 4.0), (92, 2.0)]
    nav = make_df(
        spark, NAV.columns, [("F", january(day), price) for day, price in prices]
    )
    closes = make_df(
        spark,
        BENCHMARKS_SCHEMA,
        [("NIFTY100", january(30), 1.0), ("NIFTY100", january(61), 3.0)],
    )
    assert_rows_equal(
        sip_backtest(
            nav, closes, make_df(spark, FUNDS.columns, [("F",)]), lengths=[2, 4]
        ),
        [("F", "2024-01", 2, 2.5, 4.0, None), ("F", "2024-02", 2, 0.5, 0.5, 2.0)],
    )
