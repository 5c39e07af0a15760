"""Merge job: insert the feed's new transactions into the warehouse without creating duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from navloom.analytics.cleaning import clean_transactions
from navloom.analytics.investors import TRANSACTION_DATE_COL
from navloom.functions.dates import month_label, month_start
from navloom.jobs.outputs import materialize_summary
from navloom.operators.dedup import unseen_rows
from navloom.operators.frames import union_with_label
from navloom.scratch import materialize, releasing
from navloom.sources.datasets import LINE_NO, TRANSACTIONS
from navloom.sources.feed import (
    parse_lines,
    parsed_transactions,
    read_feed,
    set_rejects_aside,
)
from navloom.sources.warehouse import Warehouse


@releasing()
def run(
    spark: SparkSession, feed_path: str, warehouse_dir: str, output_dir: str
) -> DataFrame:
    """Merge a feed into the transactions table and return monthly row counts before and after.

    Feed rows get the standard transaction cleaning and are inserted unless an identical row exists.
    The merge is insert-only, so a rerun adds only the rows an interrupted run missed. Unparseable
    lines are quarantined in the output directory as ``rejected_lines``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    funds_df = warehouse.tables().funds
    lines_df = parse_lines(read_feed(spark, feed_path))
    set_rejects_aside(lines_df, output_dir)

    incoming_df = materialize(
        clean_transactions(parsed_transactions(lines_df).drop(LINE_NO), funds_df)
    )
    inserted_df = materialize(
        unseen_rows(
            incoming_df,
            warehouse.months_of(TRANSACTIONS, incoming_df),
            TRANSACTION_DATE_COL,
        )
    )
    warehouse.append(TRANSACTIONS, inserted_df)
    return materialize_summary(
        _monthly_changes(warehouse.tables().transactions, inserted_df)
    )


def _monthly_changes(merged_df: DataFrame, inserted_df: DataFrame) -> DataFrame:
    labeled_df = union_with_label(
        {"merged": merged_df, "inserted": inserted_df}, "part"
    )
    is_merged = col("part") == "merged"
    is_inserted = col("part") == "inserted"
    monthly_df = labeled_df.groupBy(
        month_start(TRANSACTION_DATE_COL).alias("month")
    ).agg(
        (count_if(is_merged) - count_if(is_inserted)).alias("rows_before"),
        count_if(is_inserted).alias("rows_inserted"),
        count_if(is_merged).alias("rows_after"),
        F.sum(when(is_merged, col("amount_inr"))).alias("total_amount_inr"),
    )
    return monthly_df.withColumn("month", month_label("month"))
