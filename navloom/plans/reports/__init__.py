"""The ten standard reports, computed directly from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics.reports import REPORTS
from navloom.plans.inputs import cleaned


def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five funds by reported assets under management (AUM)."""
    return REPORTS["top_funds_by_aum"].run_on(cleaned(spark, data_dir))


def monthly_avg_nav(
    spark: SparkSession, data_dir: str, amfi_code: str | None = None
) -> DataFrame:
    """Compute the average NAV per calendar month, for all funds or the given fund."""
    return REPORTS["monthly_avg_nav"].run_on(
        cleaned(spark, data_dir), amfi_code=amfi_code
    )


def sip_yoy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industry SIP inflow for the latest 12 months with a year-over-year growth figure."""
    return REPORTS["sip_yoy_trend"].run_on(cleaned(spark, data_dir))


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total transaction amount and count by state."""
    return REPORTS["transactions_by_state"].run_on(cleaned(spark, data_dir))


def low_expense_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funds with an expense ratio below 1%."""
    return REPORTS["low_expense_funds"].run_on(cleaned(spark, data_dir))


def top_funds_by_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five funds by reported Sharpe ratio."""
    return REPORTS["top_funds_by_sharpe"].run_on(cleaned(spark, data_dir))


def transaction_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and total amount by transaction type."""
    return REPORTS["transaction_type_split"].run_on(cleaned(spark, data_dir))


def avg_sip_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average SIP instalment by age group."""
    return REPORTS["avg_sip_by_age"].run_on(cleaned(spark, data_dir))


def top_houses_latest_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three fund houses by AUM on the latest reporting date."""
    return REPORTS["top_houses_latest_aum"].run_on(cleaned(spark, data_dir))


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total portfolio weight and fund count by sector."""
    return REPORTS["sector_exposure"].run_on(cleaned(spark, data_dir))
