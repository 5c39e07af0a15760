"""Maintain each fund's latest NAV, peak and drawdown from prices that may arrive out of order.

A late price can change every later drawdown. The streaming state therefore holds each day's first
price, grouped by fund and month. A micro-batch re-aggregates only the affected months, and each
fund's status is derived from its few monthly summary rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    least,
    max_by,
    min_by,
    posexplode,
    when,
)

from navloom.analytics.cleaning import filter_known_funds
from navloom.functions.dates import is_weekday, month_start
from navloom.functions.numbers import is_positive, pct_change
from navloom.operators.series import date_window
from navloom.sources.datasets import LINE_NO, NAV
from navloom.sources.parquet import stream_table
from navloom.sources.partitions import Partitioning
from navloom.sources.store import KEY_BUCKETS, Store, Table
from navloom.streaming.job import MicroBatch, StreamJob

MONTH_KEY = ("amfi_code", "month")
SUMMARY_COLUMNS = {
    "n_prices": "bigint",
    "last_date": "date",
    "last_nav": "double",
    "peak_nav": "double",
}
MAX_DRAWDOWN_COLUMNS = {"max_drawdown_pct": "double"}

MONTHS_TABLE = Table(
    "months",
    {
        "amfi_code": "string",
        "month": "date",
        **SUMMARY_COLUMNS,
        "low_nav": "double",
        **MAX_DRAWDOWN_COLUMNS,
    },
    Partitioning("month"),
)
STATUS_TABLE = Table(
    "drawdown_status",
    {
        "amfi_code": "string",
        **SUMMARY_COLUMNS,
        "drawdown_pct": "double",
        **MAX_DRAWDOWN_COLUMNS,
    },
    Partitioning("amfi_code", KEY_BUCKETS),
)


def monthly_first_prices(stream: DataFrame, funds: DataFrame) -> DataFrame:
    """Collect each weekday's NAV with the lowest line number into ``navs``, per fund and month.

    The lowest line number wins regardless of arrival order, so a late row can invalidate a
    previously accepted price.
    """
    daily_line_nos = [when(F.day("date") == day, col(LINE_NO)) for day in range(1, 32)]
    weekday_df = stream.filter(is_weekday("date")).withColumn(
        "month", month_start("date")
    )
    first_navs = array(*(min_by("nav", line_no) for line_no in daily_line_nos))
    return weekday_df.groupBy(*MONTH_KEY).agg(first_navs.alias("navs"))


def write_status(store: Store, batch: MicroBatch) -> None:
    """Upsert the monthly summaries for a micro-batch, then the status of the affected funds."""
    updated_df = filter_known_funds(batch.rows, batch.funds)
    daily_df = updated_df.select(*MONTH_KEY, posexplode("navs").alias("day", "nav"))
    prices_df = daily_df.withColumn("date", date_add("month", "day"))
    store.upsert(MONTHS_TABLE, _summarise_months(prices_df), MONTH_KEY)
    monthly_df = store.read(MONTHS_TABLE).join(updated_df, "amfi_code", "left_semi")
    store.upsert(STATUS_TABLE, _summarise_funds(monthly_df), ["amfi_code"])


def fund_status(store: Store) -> DataFrame:
    """Return the drawdown status of each fund with at least one valid weekday price."""
    return store.read(STATUS_TABLE).filter(col("n_prices") > 0)


def _summarise_months(prices_df: DataFrame) -> DataFrame:
    """Aggregate daily prices by fund and month.

    A month with no valid prices still produces a row, which replaces its previous summary.
    """
    nav = col("nav")
    price_date = when(nav.isNotNull(), col("date"))
    month_to_date_window = Window.partitionBy(*MONTH_KEY).orderBy("date")
    return (
        prices_df.withColumn("nav", when(is_positive(nav), nav))
        .withColumn(
            "drawdown_pct", pct_change(nav, F.max(nav).over(month_to_date_window))
        )
        .groupBy(*MONTH_KEY)
        .agg(
            count(nav).alias("n_prices"),
            F.max(price_date).alias("last_date"),
            max_by(nav, price_date).alias("last_nav"),
            F.max(nav).alias("peak_nav"),
            F.min(nav).alias("low_nav"),
            F.min("drawdown_pct").alias("max_drawdown_pct"),
        )
    )


def _summarise_funds(monthly_df: DataFrame) -> DataFrame:
    """Roll up monthly summaries into one status row per fund.

    The maximum drawdown either occurs within one month or runs from an earlier month's peak to a
    later month's low.
    """
    prior_months = date_window("amfi_code", "month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_df = (
        monthly_df.withColumn(
            "across", pct_change(col("low_nav"), F.max("peak_nav").over(prior_months))
        )
        .groupBy("amfi_code")
        .agg(
            F.sum("n_prices").alias("n_prices"),
            F.max("last_date").alias("last_date"),
            max_by("last_nav", "last_date").alias("last_nav"),
            F.max("peak_nav").alias("peak_nav"),
            F.min(least("max_drawdown_pct", "across")).alias("max_drawdown_pct"),
        )
    )
    return summary_df.withColumn(
        "drawdown_pct", pct_change(col("last_nav"), col("peak_nav"))
    )


JOB = StreamJob(
    source=partial(stream_table, NAV.raw_columns),
    query=monthly_first_prices,
    write=write_status,
    result=fund_status,
)
