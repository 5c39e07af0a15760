"""Backtest monthly systematic investment plans (SIPs) for every fund and start month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from navloom.analytics.benchmarks import INDEX_NAMES, fund_benchmark_map
from navloom.functions.dates import month_label, month_start
from navloom.operators.frames import drop_null_rows
from navloom.operators.series import date_window, forward_fill_daily

PLAN_MONTHS = (12, 36)


def sip_backtest(
    nav: DataFrame,
    benchmarks: DataFrame,
    funds: DataFrame,
    lengths: Sequence[int] = PLAN_MONTHS,
) -> DataFrame:
    """Compute the final value per rupee invested for each plan with enough NAV history.

    A plan invests equal amounts on the first NAV date of each month and is valued on the first NAV
    date of the month after its last instalment. For comparison, the result includes a lump sum
    invested on the start date and the same plan in the fund's benchmark. The benchmark multiple is
    null if the index has no close on or before one of the plan's dates.
    """
    by_fund_month = drop_null_rows(nav, "nav").groupBy("amfi_code", month_start("date"))
    monthly_nav = by_fund_month.agg(
        F.min("date").alias("date"), min_by("nav", "date").alias("nav")
    )
    fund_benchmarks = fund_benchmark_map(funds).select("amfi_code", "benchmark_used")
    prices = _with_index_close_asof(
        monthly_nav.join(fund_benchmarks, "amfi_code"), benchmarks
    )
    fund_window = date_window("amfi_code")

    def build_plan_struct(n_months: int) -> Column:
        def compute_multiple(price_col: str, n_payments: int) -> Column:
            units = avg(1 / col(price_col)).over(
                fund_window.rowsBetween(0, n_payments - 1)
            )
            return when(
                isnotnull(price_col),
                units * lead(price_col, n_months).over(fund_window),
            )

        return struct(
            lit(n_months).alias("n_months"),
            compute_multiple("nav", n_months).alias("sip_multiple"),
            compute_multiple("nav", 1).alias("lumpsum_multiple"),
            compute_multiple("close", n_months).alias("benchmark_multiple"),
        )

    plans = prices.withColumn("plans", array(*map(build_plan_struct, lengths)))
    results = plans.select(
        "amfi_code", month_label("date").alias("start_month"), inline("plans")
    )
    return drop_null_rows(results, "sip_multiple")


def _with_index_close_asof(df: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add the latest ``close`` of the fund's index on or before each date (an as-of join)."""
    closes = drop_null_rows(benchmarks, "date").filter(
        col("index_name").isin(*INDEX_NAMES)
    )
    closes = closes.withColumnRenamed("index_name", "benchmark_used")
    daily_closes = forward_fill_daily(closes, "benchmark_used", "close_value").select(
        *closes.columns
    )
    last_closes = closes.groupBy("benchmark_used").agg(
        F.max("date").alias("last_date"),
        max_by("close_value", "date").alias("last_close"),
    )
    # Both tables are safe to broadcast: at most one row per index in INDEX_NAMES and calendar day.
    joined = df.join(broadcast(daily_closes), ["benchmark_used", "date"], "left")
    joined = joined.join(broadcast(last_closes), "benchmark_used", "left")
    fallback_close = when(col("date") > col("last_date"), col("last_close"))
    return joined.withColumn("close", coalesce("close_value", fallback_close))
