"""Reporting job: run the ten standard SQL reports against the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics.reports import REPORTS
from navloom.jobs.outputs import publish_results
from navloom.operators.frames import row_counts
from navloom.sources.warehouse import Warehouse


def run(spark: SparkSession, warehouse_dir: str, output_dir: str) -> DataFrame:
    """Write each standard report as a separate dataset and return their row counts."""
    Warehouse(spark, warehouse_dir).create_views()
    results = {name: partial(report.run, spark) for name, report in REPORTS.items()}
    return row_counts(publish_results(spark, output_dir, results), "report")
