"""Queries on the downside risk of funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics import risk
from navloom.plans.inputs import cleaned
from navloom.scratch import materialize


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily drawdown from its running peak NAV."""
    return risk.drawdown_series(cleaned(spark, data_dir).nav)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown, with no rounding or minimum history requirement."""
    return risk.max_drawdown(cleaned(spark, data_dir).nav)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's drawdown episodes with their depth and recovery."""
    return risk.drawdown_episodes(cleaned(spark, data_dir).nav)


def var_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily value at risk (VaR) and expected shortfall at 95% confidence."""
    return risk.var_report(cleaned(spark, data_dir).nav)


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each fund's losses exceeded the VaR estimated from its preceding year."""
    return risk.var_backtest(cleaned(spark, data_dir).nav)


def nav_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a fund's return is an outlier relative to its recent returns."""
    return risk.nav_outlier_days(cleaned(spark, data_dir).nav)


def approx_category_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate VaR by sub-category and year, pooling the funds in each sub-category."""
    tables = cleaned(spark, data_dir)
    return risk.approx_category_var(materialize(tables.nav.drop("nav")), tables.funds)
