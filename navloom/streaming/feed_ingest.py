"""Ingest the feed as a stream: store valid transactions, quarantine bad rows, count all lines."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from navloom.analytics.cleaning import has_valid_amount, normalise_transactions
from navloom.analytics.quality import flag_unknown_funds
from navloom.functions.aggregates import sum_if
from navloom.scratch import cached
from navloom.sources import feed
from navloom.sources.datasets import LINE_NO, TRANSACTIONS
from navloom.sources.parquet import stream_table
from navloom.sources.store import DELIVERY_COLUMN, Store, Table
from navloom.streaming.job import MicroBatch, StreamJob

VALID = "valid"
BAD_AMOUNT = "bad_amount"
UNKNOWN_FUND = "unknown_fund"

# Maps each ledger counter to the line statuses it counts.
COUNTER_STATUSES = {
    "skipped_lines": (feed.SKIPPED,),
    "rejected_lines": (feed.REJECTED,),
    "invalid_rows": (BAD_AMOUNT, UNKNOWN_FUND),
    "valid_rows": (VALID,),
}
METRIC_COLUMNS = {
    "n_lines": "bigint",
    **dict.fromkeys(COUNTER_STATUSES, "bigint"),
    "valid_amount_inr": "double",
}

# Every table is partitioned by micro-batch, so a replay overwrites only its own partition.
LINEAGE_COLUMNS = {DELIVERY_COLUMN: "string", "file_name": "string"}
VALID_ROWS_TABLE = Table(
    "transactions", {**LINEAGE_COLUMNS, LINE_NO: "bigint", **TRANSACTIONS.columns}
)
QUARANTINE_TABLE = Table(
    "quarantine", {**LINEAGE_COLUMNS, **feed.FEED_COLUMNS, "status": "string"}
)
LEDGER_TABLE = Table("ledger", {**LINEAGE_COLUMNS, **METRIC_COLUMNS})


def ingest(store: Store, batch: MicroBatch) -> None:
    """Validate a micro-batch of numbered lines and write the output tables. Duplicates are kept."""
    status = col("status")
    validation_status = (
        when(status != feed.PARSED, status)
        .when(~has_valid_amount(), BAD_AMOUNT)
        .when(col("is_orphan"), UNKNOWN_FUND)
        .otherwise(VALID)
    )
    metrics = [
        count("*").alias("n_lines"),
        *(
            count_if(status.isin(*statuses)).alias(name)
            for name, statuses in COUNTER_STATUSES.items()
        ),
        sum_if(status == VALID, col("amount_inr")).alias("valid_amount_inr"),
    ]
    flagged_df = flag_unknown_funds(feed.parse_lines(batch.rows), batch.funds)
    classified_df = flagged_df.withColumns(
        {"status": validation_status, DELIVERY_COLUMN: lit(str(batch.number))}
    )
    with cached(classified_df) as lines_df:
        store.overwrite(
            VALID_ROWS_TABLE, normalise_transactions(lines_df.filter(status == VALID))
        )
        store.overwrite(
            QUARANTINE_TABLE, lines_df.filter(~status.isin(VALID, feed.SKIPPED))
        )
        store.overwrite(LEDGER_TABLE, lines_df.groupBy(*LINEAGE_COLUMNS).agg(*metrics))


def ingest_files(store: Store, batch: MicroBatch) -> None:
    """Number the lines in a micro-batch of CSV files and ingest them using each file's header."""
    ingest(store, replace(batch, rows=feed.number_lines(batch.rows)))


def ledger(store: Store) -> DataFrame:
    """Return line counts by outcome and the total valid amount for each ingested file."""
    totals = [F.sum(name).alias(name) for name in METRIC_COLUMNS]
    return store.read(LEDGER_TABLE).groupBy("file_name").agg(*totals)


JOB = StreamJob(
    source=partial(stream_table, feed.FEED_COLUMNS), write=ingest, result=ledger
)
FILES_JOB = StreamJob(source=feed.stream_feed_files, write=ingest_files, result=ledger)
