"""Dashboard job: build the extracts for the four pages of the fund dashboard.

Every extract is aggregated by fund, fund house, month or segment, so a BI tool never has to load
daily prices, transactions or individual investors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from navloom.analytics import (
    benchmarks,
    charts,
    flows,
    investors,
    performance,
    portfolio,
    scoring,
)
from navloom.analytics.reports import REPORTS
from navloom.jobs.outputs import Results, publish_results
from navloom.operators.frames import row_counts
from navloom.scratch import materialize, releasing
from navloom.sources.datasets import Tables
from navloom.sources.warehouse import Warehouse


@releasing()
def run(spark: SparkSession, warehouse_dir: str, output_dir: str) -> DataFrame:
    """Refresh the dashboard extracts, one directory per page, and return their row counts."""
    tables = Warehouse(spark, warehouse_dir).tables()
    pages = {
        "investor_analytics": _investor_analytics(tables),
        "fund_performance": _fund_performance(tables),
        "market_trends": _market_trends(tables),
        "industry_overview": _industry_overview(tables),
    }
    extracts = {
        f"{page}/{name}": build for page in pages for name, build in pages[page].items()
    }
    counts_df = row_counts(publish_results(spark, output_dir, extracts), "path")
    path_parts = split("path", "/")
    return counts_df.select(
        path_parts[0].alias("page"), path_parts[1].alias("extract_name"), "n_rows"
    )


def _industry_overview(tables: Tables) -> Results:
    return {
        "headline_figures": lambda: charts.universe_summary(
            tables.funds, tables.performance
        ),
        "house_aum_growth": lambda: flows.house_aum_growth(tables.aum),
        "fund_counts": lambda: charts.fund_counts(tables.funds),
        "folio_counts": lambda: tables.folios.orderBy("month"),
    }


def _fund_performance(tables: Tables) -> Results:
    nav_df = tables.nav
    benchmarks_df = tables.benchmarks
    metrics_df = materialize(
        performance.fund_metrics(nav_df, benchmarks_df, tables.funds)
    )
    scorecard_df = materialize(scoring.fund_scorecard(metrics_df))
    scores_df = scorecard_df.select("amfi_code", "fund_score")
    return {
        "fund_facts": lambda: metrics_df.join(scores_df, "amfi_code").join(
            portfolio.sector_hhi(portfolio.current_holdings(tables.holdings)),
            "amfi_code",
            "left",
        ),
        "trailing_returns": lambda: performance.trailing_returns(nav_df, tables.funds),
        "top_funds_vs_benchmark": lambda: charts.top_funds_vs_benchmark(
            nav_df, benchmarks_df, scorecard_df
        ),
    }


def _investor_analytics(tables: Tables) -> Results:
    return {
        "transaction_cube": lambda: flows.transaction_cube(tables.transactions),
        "at_risk_by_segment": lambda: investors.at_risk_by_segment(tables.transactions),
        "cohort_retention": lambda: investors.cohort_retention(tables.transactions),
    }


def _market_trends(tables: Tables) -> Results:
    transactions_df = tables.transactions
    return {
        "sip_growth": lambda: flows.sip_growth_vs_industry(
            transactions_df, tables.sip_industry
        ),
        "category_flows": lambda: flows.category_flows_vs_industry(
            transactions_df, tables.funds, tables.category_flows
        ),
        "sector_exposure": lambda: REPORTS["sector_exposure"].run_on(tables),
        "benchmark_trend": lambda: benchmarks.benchmark_trend(tables.benchmarks),
    }
