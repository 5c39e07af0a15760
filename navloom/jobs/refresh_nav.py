"""NAV refresh job: incrementally update the stored weekday series from price deliveries.

A new price can only affect dates between the previous and next stored weekday prices, which are
either in the same month or at the boundary of another. Each delivery therefore reads all prices for
the affected months and only the boundary rows of the others, and rewrites only changed months.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from navloom.analytics.cleaning import (
    PRICE_KEY,
    select_valid_prices,
    first_prices,
    forward_fill_weekdays,
)
from navloom.functions.dates import month_start
from navloom.operators.series import cumulative_window
from navloom.scratch import releasing
from navloom.sources import files
from navloom.sources.csv_files import parse_raw_text, read_raw_text
from navloom.sources.datasets import NAV
from navloom.sources.parquet import is_parquet, read_fund_codes, read_table
from navloom.sources.partitions import Partitioning
from navloom.sources.store import DELIVERY_COLUMN, Store, Table

logger = logging.getLogger(__name__)

MONTH_KEY = ["amfi_code", "month"]

SERIES_TABLE = Table("series", NAV.columns, Partitioning("date"))
# The first price per fund and date is kept even if invalid, so later duplicates can be detected.
FIRST_PRICES_TABLE = Table(
    "first_prices",
    {**NAV.delivered_columns, DELIVERY_COLUMN: "string"},
    Partitioning("date"),
)
# Per fund and month: the first and last valid rows, and the first and last weekday prices.
MONTH_BOUNDARIES_TABLE = Table(
    "month_edges",
    {
        "amfi_code": "string",
        "month": "date",
        "edges": "array<struct<date: date, nav: double>>",
    },
    Partitioning("month"),
)


@releasing()
def run(
    spark: SparkSession, delivery_path: str, funds_path: str, store_dir: str
) -> DataFrame:
    """Apply a delivery of raw prices, unless already applied, and return the stored series.

    The delivery is a ``.parquet`` table or CSV. It is identified by its path plus the sizes and
    modification times of its files, so a path can be reused for later deliveries.
    """
    delivery_id = files.get_delivery_id(spark, delivery_path)
    if is_parquet(delivery_path):
        prices_df = read_table(spark, delivery_path, NAV.raw_columns)
    else:
        prices_df = parse_raw_text(read_raw_text(spark, delivery_path, NAV), NAV)
    store = Store(spark, store_dir)
    if not apply_delivery(
        store, delivery_id, prices_df, read_fund_codes(spark, funds_path)
    ):
        logger.warning(
            "Skipped %s, which was applied before and has not changed", delivery_path
        )
    return store.read(SERIES_TABLE)


@releasing()
def apply_delivery(
    store: Store, name: str, prices: DataFrame, funds: DataFrame
) -> bool:
    """Upsert a delivery so the series matches a full recompute over all prices received so far.

    A late-arriving price replaces a forward-filled value, and updates the dates filled from it and
    the next return. Returns whether the delivery was new.
    """

    def update(delivery_id: str) -> None:
        first_prices_df = store.admit(
            FIRST_PRICES_TABLE,
            delivery_id,
            first_prices(prices, funds),
            _filter_new_prices,
        )
        new_df = _flag_valid_prices(first_prices_df, is_new=True)
        existing_df = _flag_valid_prices(first_prices_df, is_new=False)
        affected_months_df = new_df.select(*MONTH_KEY).distinct()
        affected_prices_df = new_df.unionByName(
            existing_df.join(affected_months_df, MONTH_KEY, "left_semi")
        )
        store.upsert(
            MONTH_BOUNDARIES_TABLE, _get_month_boundaries(affected_prices_df), MONTH_KEY
        )

        fund_months_df = store.read(MONTH_BOUNDARIES_TABLE).join(
            affected_months_df, "amfi_code", "left_semi"
        )
        boundaries_df = fund_months_df.join(affected_months_df, MONTH_KEY, "left_anti")
        boundaries_df = boundaries_df.select(
            *MONTH_KEY, inline("edges"), lit(False).alias("is_new")
        )
        store.upsert(
            SERIES_TABLE,
            _compute_changed_days(
                affected_prices_df.unionByName(boundaries_df).drop("month")
            ),
            PRICE_KEY,
        )

    return store.apply(name, update)


def _filter_new_prices(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    return arrived.join(stored, PRICE_KEY, "left_anti")


def _flag_valid_prices(first_prices_df: DataFrame, is_new: bool) -> DataFrame:
    extra_cols = {"month": month_start("date"), "is_new": lit(is_new)}
    return select_valid_prices(
        first_prices_df.filter(col("is_new") == is_new)
    ).withColumns(extra_cols)


def _get_month_boundaries(valid_df: DataFrame) -> DataFrame:
    price_date, nav = col("date"), col("nav")
    boundaries = [
        struct(agg_fn(date_col).alias("date"), agg_by_fn(nav, date_col).alias("nav"))
        for date_col in (price_date, when(nav.isNotNull(), price_date))
        for agg_fn, agg_by_fn in ((F.min, min_by), (F.max, max_by))
    ]
    non_null_boundaries = F.filter(
        array(*boundaries), lambda boundary: boundary["date"].isNotNull()
    )
    return valid_df.groupBy(*MONTH_KEY).agg(
        array_distinct(non_null_boundaries).alias("edges")
    )


def _compute_changed_days(valid_df: DataFrame) -> DataFrame:
    """Return the daily rows that the new prices may insert or update.

    Stored weekday prices are anchors that split a fund's rows into segments, with adjacent segments
    sharing an anchor. In a segment with a new row, all dates after its first anchor are recomputed.
    """
    is_new = col("is_new")
    anchor_count = col("number")
    is_anchor = col("nav").isNotNull() & ~is_new
    numbered_df = valid_df.withColumn(
        "number", count_if(is_anchor).over(cumulative_window("amfi_code"))
    )
    segment_ids = explode(sequence(anchor_count - is_anchor.cast("int"), anchor_count))
    segment_window = Window.partitionBy("amfi_code", "side")
    segment_cols = {
        "has_new": bool_or(is_new).over(segment_window),
        "opened_on": when(col("side") > 0, F.min("date").over(segment_window)),
    }
    segments_df = numbered_df.withColumn("side", segment_ids).withColumns(segment_cols)
    filled_df = forward_fill_weekdays(
        segments_df.filter("has_new"), key=["amfi_code", "side"]
    )
    return filled_df.filter(~col("date").eqNullSafe(col("opened_on")))
