"""Queries on fund and benchmark returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics import backtest, benchmarks, performance
from navloom.plans.inputs import cleaned


def fund_benchmark_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fund's stated benchmark to an index series."""
    return benchmarks.fund_benchmark_map(cleaned(spark, data_dir).funds)


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns for all market indices, aligned to a common calendar."""
    return benchmarks.benchmark_returns(cleaned(spark, data_dir).benchmarks)


def return_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's CAGR, volatility, Sharpe ratio and Sortino ratio."""
    return performance.return_ratios(cleaned(spark, data_dir).nav)


def alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's alpha and beta against its benchmark."""
    tables = cleaned(spark, data_dir)
    return performance.alpha_beta(tables.nav, tables.benchmarks, tables.funds)


def fund_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all return and risk metrics for each fund with enough history."""
    tables = cleaned(spark, data_dir)
    return performance.fund_metrics(tables.nav, tables.benchmarks, tables.funds)


def rolling_sharpe(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] | None = None,
    lowest_codes: int | None = None,
) -> DataFrame:
    """Compute the 90-day rolling Sharpe ratio for all funds or a selected subset."""
    nav_df = cleaned(spark, data_dir).nav
    return performance.rolling_sharpe(nav_df, codes=codes, lowest_codes=lowest_codes)


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's 90-day rolling beta and tracking error."""
    tables = cleaned(spark, data_dir)
    return performance.rolling_beta(tables.nav, tables.benchmarks, tables.funds)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's 1-month, 1-year and 3-year return and peer rank at every month end."""
    tables = cleaned(spark, data_dir)
    return performance.trailing_returns(tables.nav, tables.funds)


def performance_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funds' year-over-year transitions between peer-group return quartiles."""
    tables = cleaned(spark, data_dir)
    return performance.performance_persistence(tables.nav, tables.funds)


def capture_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's upside and downside capture ratios against its benchmark."""
    tables = cleaned(spark, data_dir)
    return performance.capture_ratios(tables.nav, tables.benchmarks, tables.funds)


def fund_style_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's exposure to large-cap, mid-cap and small-cap equities and to bonds."""
    tables = cleaned(spark, data_dir)
    return performance.fund_style_regression(tables.nav, tables.benchmarks)


def sip_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a SIP for each fund and start month against a lump sum and the benchmark."""
    tables = cleaned(spark, data_dir)
    return backtest.sip_backtest(tables.nav, tables.benchmarks, tables.funds)
