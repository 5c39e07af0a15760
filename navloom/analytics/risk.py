"""Downside risk metrics from cleaned NAV data: drawdowns, value at risk (VaR) and outliers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    lead,
    max_by,
    percentile_approx,
    rank,
    struct,
    try_divide,
    when,
    year,
)

from navloom.conventions import (
    MIN_HISTORY_DAYS,
    ROLLING_DAYS,
    TRADING_DAYS,
    VAR_CONFIDENCE,
)
from navloom.functions import finance
from navloom.functions.numbers import pct_change, round_half_even
from navloom.operators.frames import drop_null_rows
from navloom.operators.joins import lookup
from navloom.operators.ranking import sort_result
from navloom.operators.rolling import rolling_moments, rolling_quantile
from navloom.operators.series import date_window, cumulative_window
from navloom.scratch import materialize

RETURN_COL = "daily_return_pct"


def with_drawdown(nav: DataFrame) -> DataFrame:
    """Add ``peak_nav`` (the fund's running maximum NAV) and ``drawdown_pct`` (decline from it)."""
    with_peak = nav.withColumn(
        "peak_nav", F.max("nav").over(cumulative_window("amfi_code"))
    )
    return with_peak.withColumn("drawdown_pct", pct_change(col("nav"), col("peak_nav")))


def drawdown_series(nav: DataFrame) -> DataFrame:
    """Return each fund's daily drawdown from its running maximum NAV."""
    return with_drawdown(nav.select("amfi_code", "date", "nav"))


def max_drawdown(nav: DataFrame) -> DataFrame:
    """Return each fund's maximum drawdown as a zero or negative percentage."""
    max_drawdown_expr = F.min("drawdown_pct").alias("max_drawdown_pct")
    return with_drawdown(nav).groupBy("amfi_code").agg(max_drawdown_expr)


def drawdown_episodes(nav: DataFrame) -> DataFrame:
    """Return one row per drawdown episode, with its trough and recovery date (null if ongoing)."""
    at_peak = col("nav") >= col("peak_nav")
    daily = with_drawdown(nav).withColumns(
        {
            "peak_date": F.max(when(at_peak, col("date"))).over(
                cumulative_window("amfi_code")
            ),
            "next_date": lead("date").over(date_window("amfi_code")),
        }
    )
    return (
        daily.filter(~at_peak)
        .groupBy("amfi_code", "peak_date")
        .agg(
            F.min(struct("nav", "date"))["date"].alias("trough_date"),
            max_by("next_date", "date").alias("recovery_date"),
            F.min("drawdown_pct").alias("depth_pct"),
            count("*").alias("weekdays"),
        )
    )


def with_return_ranks(nav: DataFrame) -> DataFrame:
    """Add ``n_returns`` (non-null returns per fund) and ``n_below`` (count of lower returns)."""
    rank_window = Window.partitionBy("amfi_code").orderBy(asc_nulls_last(RETURN_COL))
    fund_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return nav.withColumns(
        {
            "n_below": rank().over(rank_window) - 1,
            "n_returns": count(RETURN_COL).over(fund_window),
        }
    )


def tail_risk(confidence: float = VAR_CONFIDENCE) -> tuple[Column, Column]:
    """Return VaR and expected shortfall aggregates for the output of :func:`with_return_ranks`."""
    metric_args = (col(RETURN_COL), col("n_below"), col("n_returns"), confidence)
    return finance.value_at_risk(*metric_args), finance.expected_shortfall(*metric_args)


def var_report(
    nav: DataFrame,
    confidence: float = VAR_CONFIDENCE,
    min_returns: int = MIN_HISTORY_DAYS,
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Compute historical VaR and expected shortfall per fund, sorted by highest risk first."""
    var, cvar = tail_risk(confidence)
    report = (
        with_return_ranks(nav)
        .filter(col("n_returns") >= min_returns)
        .groupBy("amfi_code")
        .agg(
            round_half_even(var, 3).alias("var_95_daily_pct"),
            round_half_even(cvar, 3).alias("cvar_95_daily_pct"),
            round_half_even(var * math.sqrt(periods), 3).alias("var_95_annualised_pct"),
        )
    )
    return sort_result(report, "var_95_daily_pct", "amfi_code")


def var_backtest(
    nav: DataFrame,
    confidence: float = VAR_CONFIDENCE,
    lookback_days: int = TRADING_DAYS,
) -> DataFrame:
    """Count each fund's breaches of the VaR of its preceding ``lookback_days`` returns."""
    returns = drop_null_rows(nav, RETURN_COL).select("amfi_code", "date", RETURN_COL)
    tail_prob = finance.tail_probability(confidence)
    thresholds = rolling_quantile(
        returns, "amfi_code", RETURN_COL, lookback_days, tail_prob, lag=1
    )
    is_breach = col(RETURN_COL) < col("quantile")
    return (
        drop_null_rows(thresholds, "quantile")
        .groupBy("amfi_code")
        .agg(
            count("*").alias("days_tested"),
            count_if(is_breach).alias("breaches"),
            (100 * count_if(is_breach) / count("*")).alias("breach_pct"),
            F.max(when(is_breach, col("date"))).alias("last_breach_date"),
        )
    )


def nav_outlier_days(
    nav: DataFrame, window: int = ROLLING_DAYS, max_z: float = 6.0
) -> DataFrame:
    """Return days whose return is over ``max_z`` standard deviations from the prior window's mean.

    This flags NAVs that pass cleaning but need review, such as a misplaced decimal point.
    """
    prices = nav.select("amfi_code", "date", "nav", RETURN_COL)
    z_score = try_divide(col(RETURN_COL) - col("mean"), col("deviation"))
    moments = rolling_moments(prices, "amfi_code", RETURN_COL, window, lag=1)
    return moments.filter(F.abs(z_score) > max_z).select(
        *prices.columns, z_score.alias("z_score")
    )


def approx_category_var(
    nav: DataFrame,
    funds: DataFrame,
    confidence: float = VAR_CONFIDENCE,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate VaR of the pooled daily returns for each sub-category and year.

    Group size grows with the number of funds, so the percentile uses a mergeable sketch with a
    relative rank error of at most ``rank_error``. A second pass computes the exact tail mean for
    the reported VaR, so ``nav`` should be a materialized table.
    """
    pooled = (
        drop_null_rows(nav, RETURN_COL)
        .join(funds.select("amfi_code", "sub_category"), "amfi_code")
        .withColumn("nav_year", year("date"))
    )
    group_cols = ["sub_category", "nav_year"]
    join_key = struct(*group_cols).alias("pool")
    var = percentile_approx(
        RETURN_COL, finance.tail_probability(confidence), round(1 / rank_error)
    )
    thresholds = materialize(
        pooled.groupBy(*group_cols).agg(var.alias("limit")).select(join_key, "limit")
    )
    in_tail = col(RETURN_COL) <= col("limit")
    per_fund = (
        lookup(pooled.select("*", join_key), thresholds, ["pool"])
        .groupBy(*group_cols, "limit", "amfi_code")
        .agg(
            count("*").alias("n_returns"),
            count_if(in_tail).alias("n_tail"),
            F.sum(when(in_tail, col(RETURN_COL))).alias("tail_total"),
        )
    )
    return per_fund.groupBy(*group_cols).agg(
        count("*").alias("n_funds"),
        F.sum("n_returns").alias("n_returns"),
        F.max("limit").alias("var_95_daily_pct"),
        (F.sum("tail_total") / F.sum("n_tail")).alias("cvar_95_daily_pct"),
    )
