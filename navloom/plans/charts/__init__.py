"""Queries that return chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics import benchmarks, charts
from navloom.analytics.performance import fund_metrics
from navloom.plans.inputs import cleaned, materialize_metrics
from navloom.sources.parquet import read_raw_tables


def fund_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funds by fund house, category, sub-category and risk category."""
    return charts.fund_counts(cleaned(spark, data_dir).funds)


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the reported expense ratios and Sharpe ratios."""
    return charts.metric_histograms(cleaned(spark, data_dir).performance)


def metric_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves to overlay on the expense ratio and Sharpe ratio histograms."""
    return charts.metric_density_curves(cleaned(spark, data_dir).performance)


def top_5yr_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten funds by reported five-year return."""
    return charts.top_5yr_returns(cleaned(spark, data_dir).performance)


def risk_return_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's reported volatility, five-year return, Sharpe ratio and AUM."""
    return charts.risk_return_points(cleaned(spark, data_dir).performance)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the reported metrics."""
    return charts.correlation_matrix(cleaned(spark, data_dir).performance)


def avg_nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average NAV across all funds."""
    return charts.avg_nav_trend(cleaned(spark, data_dir).nav)


def sip_inflow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published industry SIP inflow by month."""
    return charts.sip_inflow_trend(cleaned(spark, data_dir).sip_industry)


def category_net_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum industry net inflows by category."""
    return charts.category_net_inflows(cleaned(spark, data_dir).category_flows)


def transaction_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction type's share of all transactions."""
    n_rows = read_raw_tables(spark, data_dir).transactions.count()
    return charts.transaction_type_share(cleaned(spark, data_dir).transactions, n_rows)


def sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum portfolio weights by sector, excluding holdings with no sector."""
    return charts.sector_allocation(cleaned(spark, data_dir).holdings)


def benchmark_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market index closing values, pivoted to one column per index."""
    return benchmarks.benchmark_trend(cleaned(spark, data_dir).benchmarks)


def alpha_beta_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alpha, beta and category of each fund with computed metrics."""
    tables = cleaned(spark, data_dir)
    return charts.alpha_beta_points(
        fund_metrics(tables.nav, tables.benchmarks, tables.funds)
    )


def cagr_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of computed CAGR by category."""
    tables = cleaned(spark, data_dir)
    return charts.cagr_box_stats(
        fund_metrics(tables.nav, tables.benchmarks, tables.funds)
    )


def universe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the fund universe and its reported metrics."""
    tables = cleaned(spark, data_dir)
    return charts.universe_summary(tables.funds, tables.performance)
