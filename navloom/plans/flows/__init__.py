"""Queries on fund inflows and outflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics import flows
from navloom.plans.inputs import cleaned
from navloom.sources.parquet import read_raw_tables


def fund_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly purchases, redemptions, net inflow and running total."""
    n_rows = read_raw_tables(spark, data_dir).transactions.count()
    return flows.fund_monthly_flows(cleaned(spark, data_dir).transactions, n_rows)


def category_flows_vs_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sub-category's monthly net inflow from transactions with the industry figure."""
    tables = cleaned(spark, data_dir)
    return flows.category_flows_vs_industry(
        tables.transactions, tables.funds, tables.category_flows
    )


def sip_growth_vs_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly SIP inflow and year-over-year growth by state, alongside industry growth."""
    tables = cleaned(spark, data_dir)
    return flows.sip_growth_vs_industry(tables.transactions, tables.sip_industry)


def transaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, amounts and investors over a cube of year, state, age and type."""
    return flows.transaction_cube(cleaned(spark, data_dir).transactions)


def approx_investor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct investor counts by fund and year, with totals."""
    return flows.approx_investor_reach(cleaned(spark, data_dir).transactions)


def house_aum_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund house's AUM growth, market share and rank across reporting dates."""
    return flows.house_aum_growth(cleaned(spark, data_dir).aum)
