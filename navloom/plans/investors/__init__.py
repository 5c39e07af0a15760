"""Queries on investor cohorts, behaviour, holdings and predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics import investors
from navloom.analytics.cleaning import clean_transactions_dedup_sips
from navloom.models import lapse, next_fund, segments
from navloom.plans.inputs import cleaned, load_pricing_inputs
from navloom.scratch import materialize
from navloom.sources.parquet import read_raw_tables

# Default training cutoff dates for the models. Later rows are held out for evaluation.
LAPSE_CUTOFF = date(2025, 6, 30)
PURCHASES_BEFORE = date(2025, 1, 1)


def investor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize SIP activity and the top fund by cohort (year of first transaction)."""
    raw_tables = read_raw_tables(spark, data_dir)
    return investors.investor_cohorts(
        clean_transactions_dedup_sips(raw_tables.transactions, raw_tables.funds)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that pays an instalment in each later month."""
    return investors.cohort_retention(cleaned(spark, data_dir).transactions)


def sip_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regular investors' instalment gaps, flagging investors with a gap over 35 days."""
    return investors.sip_continuity(cleaned(spark, data_dir).transactions)


def sip_at_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the share of regular investors flagged as at risk."""
    return investors.sip_at_risk_rate(sip_continuity(spark, data_dir))


def at_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the at-risk investor rate by state, city tier, age, payment mode and KYC status."""
    return investors.at_risk_by_segment(cleaned(spark, data_dir).transactions)


def sip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each investor's streaks of consecutive instalments and whether the latest is active."""
    return investors.sip_streaks(cleaned(spark, data_dir).transactions)


def sip_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAPSE_CUTOFF
) -> DataFrame:
    """Predict the probability that an investor active at the cutoff has lapsed six months later."""
    return lapse.sip_lapse_model(cleaned(spark, data_dir).transactions, cutoff)


def next_fund_recommendations(
    spark: SparkSession, data_dir: str, before: date = PURCHASES_BEFORE
) -> DataFrame:
    """Recommend five new funds per investor, training on purchases before the given date."""
    tables = cleaned(spark, data_dir)
    return next_fund.next_fund_recommendations(
        tables.transactions, tables.funds, before
    )


def investor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster investors into five segments by investment, redemption and diversification."""
    n_rows = read_raw_tables(spark, data_dir).transactions.count()
    return segments.investor_segments(
        cleaned(spark, data_dir).transactions, n_rows=n_rows
    )
