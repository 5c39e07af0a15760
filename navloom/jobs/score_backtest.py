"""Score backtest job: measure whether high-scoring funds went on to outperform the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics.score_history import returns_by_score_band, scorecard_backtest
from navloom.jobs.outputs import store_table
from navloom.scratch import releasing
from navloom.sources.warehouse import Warehouse


@releasing()
def run(spark: SparkSession, warehouse_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the table of quarter-end scores and forward returns, and return it.

    Also writes ``returns_by_score_band``, which aggregates each quarter end by score quintile.
    """
    tables = Warehouse(spark, warehouse_dir).tables()
    backtest_df = scorecard_backtest(tables.nav, tables.benchmarks, tables.funds)
    stored_df = store_table(output_dir, "scorecard_backtest", backtest_df)
    store_table(output_dir, "returns_by_score_band", returns_by_score_band(stored_df))
    return stored_df
