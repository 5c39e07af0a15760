"""Investor dimension job: maintain SCD Type 2 history of location, age group and KYC status.

The store holds transactions partitioned by month, and each version with its monthly transaction
counts. An investor's versions are recomputed from the earliest month a delivery affects, and the
stored versions are reused for earlier months. As a result, a late-arriving row can split or shift
a version, an on-time row needs no scan of older history, and delivery order does not matter.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    last,
    lead,
    struct,
    xxhash64,
)

from navloom.analytics.cleaning import clean_transactions
from navloom.analytics.investors import TRANSACTION_DATE_COL
from navloom.functions.dates import month_label, month_start
from navloom.operators.dedup import unseen_rows
from navloom.operators.frames import drop_null_rows
from navloom.operators.joins import lookup
from navloom.operators.screening import split_by_bloom_filter
from navloom.operators.series import date_window, cumulative_window
from navloom.scratch import materialize, releasing
from navloom.sources import feed, files
from navloom.sources.datasets import LINE_NO, TRANSACTIONS
from navloom.sources.parquet import read_fund_codes
from navloom.sources.partitions import PARTITION_COLUMN, Partitioning
from navloom.sources.store import DELIVERY_COLUMN, KEY_BUCKETS, Store, Table

logger = logging.getLogger(__name__)

TRACKED_COLUMNS = ("state", "city", "city_tier", "age_group", "kyc_status")
VERSION_COLUMN_TYPES = {
    **dict.fromkeys(TRACKED_COLUMNS, "string"),
    "n_transactions": "bigint",
}
VERSION_KEY = ("investor_id", "valid_from")

HISTORY_TABLE = Table(
    "transactions",
    {**TRANSACTIONS.columns, DELIVERY_COLUMN: "string"},
    Partitioning(TRANSACTION_DATE_COL),
)
VERSIONS_TABLE = Table(
    "dim_investor",
    {
        "investor_id": "string",
        "valid_from": "date",
        "valid_to": "date",
        **VERSION_COLUMN_TYPES,
        "months": f"array<struct<{TRANSACTION_DATE_COL}: date, n_transactions: bigint>>",
    },
    Partitioning("investor_id", KEY_BUCKETS),
)


@releasing()
def run(
    spark: SparkSession, feed_path: str, funds_path: str, store_dir: str
) -> DataFrame:
    """Update the investor dimension from a delivery of transactions and return all versions.

    The delivery is CSV or a ``.parquet`` table of lines. Unparseable lines are quarantined in the
    store as ``rejected_lines``.
    """
    store = Store(spark, store_dir)
    lines_df = feed.parse_lines(feed.read_feed(spark, feed_path))
    feed.set_rejects_aside(lines_df, store_dir)
    raw_df = feed.parsed_transactions(lines_df).drop(LINE_NO)
    cleaned_df = clean_transactions(raw_df, read_fund_codes(spark, funds_path))
    if not apply_delivery(store, files.get_delivery_id(spark, feed_path), cleaned_df):
        logger.warning(
            "Skipped %s, which was applied before and has not changed", feed_path
        )
    return dimension(store)


@releasing()
def apply_delivery(store: Store, name: str, transactions: DataFrame) -> bool:
    """Merge cleaned transactions into the dimension and return whether the delivery was new."""

    def update(delivery_id: str) -> None:
        incoming_df = drop_null_rows(transactions, "investor_id", TRANSACTION_DATE_COL)
        filter_new_rows = partial(unseen_rows, date=TRANSACTION_DATE_COL)
        new_df = store.admit(
            HISTORY_TABLE, delivery_id, incoming_df, filter_new_rows
        ).filter("is_new")
        affected_df = new_df.groupBy("investor_id").agg(
            F.min(month_start(TRANSACTION_DATE_COL)).alias("since")
        )
        _rebuild_versions(store, materialize(affected_df))

    return store.apply(name, update)


def dimension(store: Store) -> DataFrame:
    """Return all investor versions. ``valid_to`` is exclusive, and null for the current version."""
    return store.read(VERSIONS_TABLE).drop("months")


def _rebuild_versions(store: Store, affected_df: DataFrame) -> None:
    """Recompute and upsert each affected investor's versions from their ``since`` month onward."""
    transaction_date = col(TRANSACTION_DATE_COL)
    since = col("since")
    (earliest_month,) = affected_df.select(month_label(F.min(since))).first()
    if earliest_month is None:
        return
    history_df = store.read(HISTORY_TABLE, col(PARTITION_COLUMN) >= earliest_month)
    # On the initial load every stored row is new, so there is nothing to filter out.
    if store.applied():
        investor_hash = xxhash64("investor_id")
        history_df, _ = split_by_bloom_filter(
            history_df, investor_hash, affected_df.select(investor_hash.alias("hash"))
        )
        history_df = lookup(history_df, affected_df, ["investor_id"]).filter(
            transaction_date >= since
        )
    agg_exprs = [
        *(F.min(name).alias(name) for name in TRACKED_COLUMNS),
        count("*").alias("n_transactions"),
    ]
    # Repartition first: few rows share a key, so map-side aggregation would only sort whole splits.
    recent_df = (
        history_df.repartition("investor_id", TRANSACTION_DATE_COL)
        .groupBy("investor_id", TRANSACTION_DATE_COL)
        .agg(*agg_exprs)
    )

    store.recover(VERSIONS_TABLE)
    existing_df = store.read_near(VERSIONS_TABLE, affected_df).join(
        affected_df, "investor_id"
    )
    monthly_df = existing_df.select(
        "investor_id", *TRACKED_COLUMNS, since, inline("months")
    )
    prior_df = monthly_df.filter(transaction_date < since).drop("since")
    store.upsert(
        VERSIONS_TABLE,
        _build_scd2_versions(prior_df.unionByName(recent_df)),
        ["investor_id"],
    )


def _build_scd2_versions(daily_df: DataFrame) -> DataFrame:
    """Forward-fill the tracked columns and start a new version whenever any of them changes."""
    history_window = cumulative_window("investor_id", TRANSACTION_DATE_COL)
    profile = col("profile")
    filled_cols = [
        last(name, ignorenulls=True).over(history_window).alias(name)
        for name in TRACKED_COLUMNS
    ]
    transaction_count = F.sum("n_transactions").alias("n_transactions")
    monthly_counts = collect_list(struct(TRANSACTION_DATE_COL, "n_transactions")).alias(
        "months"
    )
    versions_df = (
        daily_df.withColumn("profile", struct(*filled_cols))
        .withColumn(
            "is_change",
            profile
            != lag(profile).over(date_window("investor_id", TRANSACTION_DATE_COL)),
        )
        .withColumn("version", count_if("is_change").over(history_window))
        .groupBy("investor_id", "version", profile, month_start(TRANSACTION_DATE_COL))
        .agg(F.min(TRANSACTION_DATE_COL).alias(TRANSACTION_DATE_COL), transaction_count)
        .groupBy("investor_id", "version", profile)
        .agg(
            F.min(TRANSACTION_DATE_COL).alias("valid_from"),
            transaction_count,
            monthly_counts,
        )
    )
    valid_to = lead("valid_from").over(date_window(*VERSION_KEY)).alias("valid_to")
    return versions_df.select(
        *VERSION_KEY, valid_to, "profile.*", "n_transactions", "months"
    )
