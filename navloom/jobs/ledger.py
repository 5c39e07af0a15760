"""Ledger job: compute daily transactions, units and assets for all funds, or for one on demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navloom.analytics.accounts import fund_daily_ledger
from navloom.jobs.outputs import store_table
from navloom.sources.warehouse import Warehouse


def run(spark: SparkSession, warehouse_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the daily ledger table for all funds and return it."""
    tables = Warehouse(spark, warehouse_dir).tables()
    ledger_df = fund_daily_ledger(tables.transactions, tables.nav)
    return store_table(output_dir, "fund_daily_ledger", ledger_df)


def look_up(
    spark: SparkSession,
    warehouse_dir: str,
    amfi_code: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return one fund's daily ledger for an inclusive date range.

    Balances include transactions before the range. Warehouse files are sorted by fund, so the
    scans skip the Parquet pages of other funds.
    """
    tables = Warehouse(spark, warehouse_dir).tables()
    fund_filter = col("amfi_code") == amfi_code
    ledger_df = fund_daily_ledger(
        tables.transactions.filter(fund_filter), tables.nav.filter(fund_filter)
    )
    return ledger_df.filter(col("nav_date").between(first_day, last_day)).orderBy(
        "nav_date"
    )
