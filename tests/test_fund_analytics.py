"""Test fund metrics, scores and reports against hand-computed results."""

from __future__ import annotations

import numpy as np
import pytest

from navloom.analytics import benchmarks, performance, risk
from navloom.analytics.reports import REPORTS
from navloom.sources.datasets import (
    BENCHMARKS,
    FUNDS,
    HOLDINGS,
    NAV,
    PERFORMANCE,
    Tables,
)
from tests.building import make_df, january, nav_from_returns, transactions, weekdays
from tests.comparing import assert_rows_equal, collect_rows

RETURNS = np.random.default_rng(2).normal(0, 1, 90).tolist()


def funds(spark, *codes):
    return make_df(spark, FUNDS.columns, [(code,) for code in codes])


def make_benchmarks(spark, returns):
    series_df = nav_from_returns(spark, {benchmarks.MARKET_INDEX: returns})
    return series_df.select("date", "amfi_code", "nav").toDF(*BENCHMARKS.columns)


def report(name, df, **parameters):
    return collect_rows(REPORTS[name].run_on(Tables(lambda _: df), **parameters))


def test_cagr_uses_row_count_not_calendar_days(spark):
    nav_df = nav_from_returns(spark, {"two years": [0.0] * 502 + [21.0], "one row": []})
    cagr_df = performance.return_ratios(nav_df).select(
        "amfi_code", "n_rows", "cagr_pct"
    )
    assert_rows_equal(cagr_df, [("two years", 504, 10.0), ("one row", 1, None)])


def test_risk_metrics_for_varying_and_constant_prices(spark):
    nav_df = nav_from_returns(
        spark, {"moving": [-4.0, -2.0, 0.0, 1.0, 3.0], "still": [0.0] * 5}
    )
    funds_df = funds(spark, "moving", "still")
    metrics_df = performance.fund_metrics(
        nav_df, make_benchmarks(spark, []), funds_df, min_days=6
    )
    metric_columns = [
        "std_dev_ann_pct",
        "sharpe_ratio",
        "sortino_ratio",
        "beta",
        "max_drawdown_pct",
    ]
    assert_rows_equal(
        metrics_df.select(
            "amfi_code", *metric_columns, "var_95_daily_pct", "cvar_95_daily_pct"
        ),
        [
            ("moving", 42.89, -2.5, -4.78, None, -5.92, -3.6, -4.0),
            ("still", 0.0, None, None, None, 0.0, 0.0, 0.0),
        ],
    )


def test_alpha_and_beta_require_thirty_paired_returns(spark):
    fund_returns = [0.01 + 1.5 * market_return for market_return in RETURNS]
    nav_df = nav_from_returns(spark, {"30": fund_returns[:30], "29": fund_returns[:29]})
    regression_df = performance.alpha_beta(
        nav_df, make_benchmarks(spark, RETURNS), funds(spark, "30", "29", "0")
    )
    expected = [("30", 30, 2.52, 1.5), ("29", 29, None, None), ("0", 0, None, None)]
    assert_rows_equal(regression_df.drop("benchmark_used"), expected)


def test_thirty_prices_suffice_for_metrics_but_not_var_report(spark):
    nav_df = nav_from_returns(
        spark, {"29": RETURNS[:28], "30": RETURNS[:29], "31": RETURNS[:30]}
    )
    metrics_df = performance.fund_metrics(
        nav_df, make_benchmarks(spark, []), funds(spark, "29", "30", "31")
    )
    assert_rows_equal(metrics_df.select("amfi_code"), [("30",), ("31",)])
    assert_rows_equal(risk.var_report(nav_df).select("amfi_code"), [("31",)])


def test_var_report_sorts_riskiest_fund_first(spark):
    scales = {"a": 1, "b": 3, "c": 2}
    nav_df = nav_from_returns(
        spark, {code: [scales[code] * r for r in RETURNS] for code in scales}
    )
    rows = risk.var_report(nav_df).collect()
    assert [row.amfi_code for row in rows] == ["b", "c", "a"]
    assert all(row.cvar_95_daily_pct <= row.var_95_daily_pct < 0 for row in rows)


def test_rolling_sharpe_starts_at_row_91_and_supports_fund_filters(spark):
    nav_df = nav_from_returns(spark, {"10": RETURNS, "9": RETURNS, "still": [0.0] * 90})
    sharpe_df = performance.rolling_sharpe(nav_df).dropna().select("amfi_code", "date")
    assert_rows_equal(sharpe_df, [("10", weekdays(91)[-1]), ("9", weekdays(91)[-1])])
    for options, code in (({"codes": ["9"]}, "9"), ({"lowest_codes": 1}, "10")):
        filtered_df = performance.rolling_sharpe(nav_df, **options)
        assert_rows_equal(filtered_df.groupBy("amfi_code").count(), [(code, 91)])


def test_drawdown_episodes_end_on_recovery_to_peak(spark):
    days = weekdays(8)
    prices = zip(
        "F" * 8, days, [None, 10.0, 10.0, 8.0, 9.0, 8.0, 10.0, 5.0], strict=True
    )
    assert_rows_equal(
        risk.drawdown_episodes(make_df(spark, NAV.columns, prices)),
        [
            ("F", days[2], days[3], days[6], -20.0, 3),
            ("F", days[6], days[7], None, -50.0, 1),
        ],
    )


@pytest.mark.parametrize(
    ("fill", "closes", "returns"),
    [
        (
            True,
            [None, 100.0, 100.0, 150.0, 75.0, 75.0],
            [None, None, 0.0, 50.0, -50.0, 0.0],
        ),
        (
            False,
            [None, 100.0, None, 150.0, 75.0, None],
            [None, None, None, None, -50.0, None],
        ),
    ],
)
def test_benchmark_returns_align_dates_across_indices(spark, fill, closes, returns):
    rows = [(january(day), "A", 1.0) for day in (1, 2, 3, 7)] + [
        (january(9), None, 1.0)
    ]
    rows += [
        (january(day), "B", close) for day, close in ((2, 100.0), (5, 150.0), (6, 75.0))
    ]
    returns_df = benchmarks.benchmark_returns(
        make_df(spark, BENCHMARKS.columns, rows), fill
    )
    expected = zip(
        "B" * 6, map(january, (1, 2, 3, 5, 6, 7)), closes, returns, strict=True
    )
    assert_rows_equal(returns_df.filter("index_name = 'B'"), expected)


def test_reports_round_half_away_from_zero(spark):
    prices = [("F", january(1), 1.0), ("F", january(2), 1.01), ("G", january(1), 2.0)]
    nav_df = make_df(spark, NAV.columns, prices)
    assert report("monthly_avg_nav", nav_df, amfi_code="F") == [("F", "2024-01", 1.01)]
    amounts = [16666.6, 16666.7, 16666.7]
    sip_df = transactions(
        spark, [("A", None, "F", "SIP", amount) for amount in amounts]
    )
    assert report("transactions_by_state", sip_df) == [(None, 0.01, 3)]
    sip_df = transactions(
        spark, [("A", None, "F", "SIP", amount) for amount in (2.3, 2.7)]
    )
    assert report("avg_sip_by_age", sip_df) == [(None, 3.0, 2)]


def test_report_parameters_are_bound_and_validated(spark):
    aum_by_code = {"9": 1, "10": 1, "1": None}
    rows = [{"amfi_code": code, "aum_crore": aum} for code, aum in aum_by_code.items()]
    performance_df = make_df(spark, PERFORMANCE.columns, rows)
    top_funds = report("top_funds_by_aum", performance_df, top_n=2)
    assert [row[:2] for row in top_funds] == [(1, "10"), (2, "9")]
    with pytest.raises(ValueError, match="no parameter limit"):
        report("top_funds_by_aum", performance_df, limit=2)
