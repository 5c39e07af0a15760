"""Maintain each investor's SIP gap status. A late-arriving instalment can clear an at-risk flag."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    when,
)

from navloom.analytics.cleaning import distinct_fund_codes
from navloom.analytics.investors import TRANSACTION_DATE_COL
from navloom.conventions import AT_RISK_GAP_DAYS, MIN_INSTALMENTS, SIP
from navloom.functions.dates import max_gap_days
from navloom.operators.joins import stream_semi_join
from navloom.sources.datasets import TRANSACTIONS
from navloom.sources.parquet import stream_table
from navloom.sources.partitions import Partitioning
from navloom.sources.store import KEY_BUCKETS, Store, Table
from navloom.streaming.job import MicroBatch, StreamJob
from navloom.streaming.transactions import deduplicate_transactions

STATUS_TABLE = Table(
    "sip_status",
    {
        "investor_id": "string",
        "sip_count": "bigint",
        "last_sip_date": "date",
        "max_gap_days": "int",
        "at_risk": "boolean",
    },
    Partitioning("investor_id", KEY_BUCKETS),
)


def running_status(stream: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the SIP status of regular investors.

    Each investor's aggregation state holds only distinct dates, so it is bounded by the date range.
    """
    is_instalment = (col("transaction_type") == SIP) & col("investor_id").isNotNull()
    instalments_df = stream_semi_join(
        deduplicate_transactions(stream, is_instalment), distinct_fund_codes(funds)
    )
    investors_df = instalments_df.groupBy("investor_id").agg(
        count("*").alias("sip_count"),
        count(TRANSACTION_DATE_COL).alias("dated_count"),
        sort_array(collect_set(TRANSACTION_DATE_COL)).alias("dates"),
    )
    regular_df = investors_df.filter(col("sip_count") >= MIN_INSTALMENTS)
    max_gap = when(col("dated_count") > 1, max_gap_days(col("dates")))
    status_df = regular_df.withColumns(
        {"last_sip_date": array_max("dates"), "max_gap_days": max_gap}
    )
    at_risk = coalesce(col("max_gap_days") > AT_RISK_GAP_DAYS, lit(False))
    return status_df.withColumn("at_risk", at_risk).select(*STATUS_TABLE.columns)


def write_status(store: Store, batch: MicroBatch) -> None:
    """Upsert the status of the investors updated in a micro-batch."""
    store.upsert(STATUS_TABLE, batch.rows, ["investor_id"])


def regular_investors(store: Store) -> DataFrame:
    """Return the status of each investor with at least ``MIN_INSTALMENTS`` instalments."""
    return store.read(STATUS_TABLE)


JOB = StreamJob(
    source=partial(stream_table, TRANSACTIONS.raw_columns),
    query=running_status,
    write=write_status,
    result=regular_investors,
)
