"""Maintain weekly transaction totals by fund and transaction type."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from navloom.analytics.cleaning import filter_known_funds
from navloom.analytics.flows import WEEKLY_KEY, weekly_fund_flows
from navloom.analytics.investors import TRANSACTION_DATE_COL
from navloom.sources.datasets import TRANSACTIONS
from navloom.sources.parquet import stream_table
from navloom.sources.partitions import Partitioning
from navloom.sources.store import Store, Table
from navloom.streaming.job import MicroBatch, StreamJob
from navloom.streaming.transactions import deduplicate_transactions

MEASURES = {"num_transactions": "bigint", "total_amount_inr": "double"}
TOTALS_TABLE = Table(
    "weekly_totals",
    {
        "amfi_code": "string",
        "week_start": "date",
        "transaction_type": "string",
        **MEASURES,
    },
    Partitioning("week_start"),
)


def running_totals(stream: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute weekly totals for all fund codes.

    Unknown funds are filtered out after aggregation, when the join no longer has hot keys.
    """
    return weekly_fund_flows(
        deduplicate_transactions(stream, col(TRANSACTION_DATE_COL).isNotNull())
    )


def write_totals(store: Store, batch: MicroBatch) -> None:
    """Upsert a micro-batch's totals for known funds, rewriting the affected month partitions."""
    store.upsert(TOTALS_TABLE, filter_known_funds(batch.rows, batch.funds), WEEKLY_KEY)


def weekly_totals(store: Store) -> DataFrame:
    """Return the transaction count and total amount by fund, week and transaction type."""
    return store.read(TOTALS_TABLE)


JOB = StreamJob(
    source=partial(stream_table, TRANSACTIONS.raw_columns),
    query=running_totals,
    write=write_totals,
    result=weekly_totals,
)
