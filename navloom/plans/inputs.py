"""Shared input loaders for the named queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics.cleaning import (
    select_valid_prices,
    clean_tables,
    first_prices,
    get_series_last_prices,
)
from navloom.analytics.performance import fund_metrics
from navloom.scratch import materialize
from navloom.sources.datasets import Dataset, Tables
from navloom.sources.parquet import read_raw_tables
from navloom.sources.warehouse import Warehouse


def cleaned(spark: SparkSession, data_dir: str) -> Tables:
    """Read and clean the raw tables in ``data_dir``."""
    return clean_tables(read_raw_tables(spark, data_dir))


def load_cleaned(
    warehouse: Warehouse, data_dir: str, datasets: Sequence[Dataset]
) -> None:
    """Clean the datasets and load them into the warehouse, sizing tasks by raw row counts."""
    raw_tables = read_raw_tables(warehouse.spark, data_dir)
    row_counts = {
        dataset: raw_tables[dataset].count()
        for dataset in datasets
        if dataset.monthly_by
    }
    warehouse.load(clean_tables(raw_tables), datasets, sizes=row_counts)


def load_pricing_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the cleaned transactions, the cleaned NAVs and the last price of each NAV series.

    Last prices are derived from the raw NAVs to avoid repeating the forward fill.
    """
    raw_tables = read_raw_tables(spark, data_dir)
    tables = clean_tables(raw_tables)
    last_prices_df = get_series_last_prices(
        select_valid_prices(first_prices(raw_tables.nav, raw_tables.funds))
    )
    return tables.transactions, tables.nav, last_prices_df


def materialize_metrics(tables: Tables) -> DataFrame:
    """Compute and materialize the fund metrics for queries that read them several times."""
    return materialize(fund_metrics(tables.nav, tables.benchmarks, tables.funds))
