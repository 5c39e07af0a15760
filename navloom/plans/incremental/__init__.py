"""Queries that run an incremental job over the raw tables and return its stored output.

Each job writes its tables to ``store_dir``, and a later call with the same directory resumes from
there. By default, a new directory is created under the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navloom.jobs import investor_dimension, merge_feed
from navloom.plans.inputs import cleaned, load_cleaned
from navloom.scratch import new_scratch_path
from navloom.sources import files
from navloom.sources.datasets import FUNDS, NAV, TRANSACTIONS
from navloom.sources.parquet import table_path
from navloom.sources.store import Store
from navloom.streaming import drawdown_status, feed_ingest, sip_status, weekly_flows
from navloom.streaming.job import StreamJob


def stream_weekly_fund_flows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate the transaction stream into weekly totals by fund and transaction type."""
    return _run_stream_job(
        weekly_flows.JOB, TRANSACTIONS.name, spark, data_dir, store_dir
    )


def stream_sip_continuity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track each regular investor's SIP gap status from the transaction stream."""
    return _run_stream_job(
        sip_status.JOB, TRANSACTIONS.name, spark, data_dir, store_dir
    )


def stream_nav_drawdown(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track each fund's latest NAV, peak and drawdown from the NAV stream."""
    return _run_stream_job(drawdown_status.JOB, NAV.name, spark, data_dir, store_dir)


def _run_stream_job(
    job: StreamJob,
    table_name: str,
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
) -> DataFrame:
    source_path = table_path(data_dir, table_name)
    funds_path = table_path(data_dir, FUNDS.name)
    return job.run(
        spark, source_path, funds_path, store_dir or new_scratch_path(spark, "stream")
    )
