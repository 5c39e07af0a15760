"""Queries that return cleaned datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from navloom.operators.dedup import require_unique
from navloom.plans.inputs import cleaned
from navloom.scratch import new_scratch_path
from navloom.sources.datasets import FUNDS
from navloom.sources.parquet import table_path


def clean_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fund dimension, one row per AMFI code. Raises if duplicates remain."""
    funds_df = cleaned(spark, data_dir).funds
    require_unique(funds_df, "amfi_code", FUNDS.name)
    return funds_df


def clean_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's NAV and daily return for every weekday in its history."""
    return cleaned(spark, data_dir).nav


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, positive-amount transactions in known funds, with normalized types."""
    return cleaned(spark, data_dir).transactions


def clean_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive holdings of known funds, with normalized stock symbols."""
    return cleaned(spark, data_dir).holdings


def clean_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUM deduplicated by fund house and date, keeping the first record."""
    return cleaned(spark, data_dir).aum


def clean_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first closing value per market index and date, then drop non-positive values."""
    return cleaned(spark, data_dir).benchmarks


def clean_sip_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly industry SIP figures, with missing values normalized to null."""
    return cleaned(spark, data_dir).sip_industry


def clean_category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly industry net inflows, with normalized category names."""
    return cleaned(spark, data_dir).category_flows


def clean_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industry folio (investor account) counts, with missing values normalized to null."""
    return cleaned(spark, data_dir).folios
