"""Exploration job: profile the cleaned datasets and compute the data for fifteen charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics import benchmarks, charts
from navloom.concurrency import map_concurrently
from navloom.jobs.outputs import materialize_summary, publish_results
from navloom.operators import profiling
from navloom.scratch import materialize, releasing
from navloom.sources.csv_files import read_cleaned_csv
from navloom.sources.datasets import DATASETS, Tables


@releasing()
def run(spark: SparkSession, cleaned_dir: str, output_dir: str) -> DataFrame:
    """Write profiles and chart data for the cleaned datasets and return a one-row summary."""
    cleaned_tables = read_cleaned_csv(spark, cleaned_dir)
    # Profiling makes several passes over a few columns each, so materialize to parse the CSV once.
    materialized = map_concurrently(
        spark, lambda dataset: materialize(cleaned_tables[dataset]), DATASETS
    )
    tables = Tables(materialized.get)
    write_results(spark, tables, output_dir)
    return materialize_summary(
        charts.universe_summary(tables.funds, tables.performance)
    )


def write_results(
    spark: SparkSession, tables: Tables, output_dir: str
) -> dict[str, DataFrame]:
    """Write the profiles and chart data for the given cleaned datasets."""
    star_schema = tables.star_schema()
    performance_df = tables.performance
    results = {
        "profile_numeric": lambda: profiling.profile_numeric(star_schema),
        "profile_tables": lambda: profiling.profile_tables(star_schema),
        "profile_categorical": lambda: profiling.profile_categorical(star_schema),
        "profile_missing": lambda: profiling.profile_missing(star_schema),
        "fund_counts": lambda: charts.fund_counts(tables.funds),
        "metric_histograms": lambda: charts.metric_histograms(performance_df),
        "metric_density_curves": lambda: charts.metric_density_curves(performance_df),
        "top_5yr_returns": lambda: charts.top_5yr_returns(performance_df),
        "risk_return_points": lambda: charts.risk_return_points(performance_df),
        "correlation_matrix": lambda: charts.correlation_matrix(performance_df),
        "avg_nav_trend": lambda: charts.avg_nav_trend(tables.nav),
        "sip_inflow_trend": lambda: charts.sip_inflow_trend(tables.sip_industry),
        "category_net_inflows": lambda: charts.category_net_inflows(
            tables.category_flows
        ),
        "transaction_type_share": lambda: charts.transaction_type_share(
            tables.transactions
        ),
        "sector_allocation": lambda: charts.sector_allocation(tables.holdings),
        "benchmark_trend": lambda: benchmarks.benchmark_trend(tables.benchmarks),
    }
    return publish_results(spark, output_dir, results)
