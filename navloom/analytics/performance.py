"""Return and risk-adjusted return metrics per fund, computed from cleaned NAV data.

Forward-filled days have a zero return and are treated as regular observations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    date_sub,
    lag,
    regr_count,
    trunc,
    try_divide,
    when,
    year,
)

from navloom.analytics import risk
from navloom.analytics.benchmarks import (
    fund_benchmark_map,
    select_index_returns,
    with_index_returns,
)
from navloom.analytics.risk import RETURN_COL
from navloom.conventions import (
    MIN_HISTORY_DAYS,
    RISK_FREE_RATE,
    ROLLING_DAYS,
    TRADING_DAYS,
    VAR_CONFIDENCE,
)
from navloom.functions import finance
from navloom.functions.dates import latest_weekday, month_label, month_number
from navloom.functions.numbers import pct_change, round_half_even
from navloom.operators.frames import pivot, drop_null_rows
from navloom.operators.ranking import percentile_rank, with_rank_counts
from navloom.operators.regression import least_squares
from navloom.operators.rolling import rolling_moments, rolling_regression
from navloom.operators.series import date_window, period_end_values
from navloom.scratch import materialize

INDEX_RETURN_COL = "index_return_pct"
FUND_LABEL_COLUMNS = (
    "amfi_code",
    "scheme_name",
    "fund_house",
    "category",
    "sub_category",
)

# Maps each style exposure column to the index used as its proxy.
STYLE_FACTORS = {
    "beta_large": "NIFTY100",
    "beta_mid": "NIFTY_MIDCAP150",
    "beta_small": "BSE_SMALLCAP",
    "beta_gilt": "CRISIL_GILT",
}


def return_ratios(
    nav: DataFrame, risk_free: float = RISK_FREE_RATE, periods: int = TRADING_DAYS
) -> DataFrame:
    """Compute unrounded CAGR, volatility, Sharpe ratio and Sortino ratio per fund."""
    agg_exprs = {"n_rows": count("*"), **_return_metric_exprs(risk_free, periods)}
    return nav.groupBy("amfi_code").agg(*_alias_columns(agg_exprs))


def alpha_beta(
    nav: DataFrame,
    benchmarks: DataFrame,
    funds: DataFrame,
    min_pairs: int = MIN_HISTORY_DAYS,
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Regress each fund's daily returns on its benchmark's, retaining funds with no NAV data."""
    n_pairs = regr_count(RETURN_COL, INDEX_RETURN_COL)
    agg_exprs = {"n_pairs": n_pairs, **_benchmark_metric_exprs(min_pairs, periods)}
    fits = (
        with_index_returns(nav, benchmarks, funds)
        .groupBy("amfi_code")
        .agg(*_alias_columns(agg_exprs))
    )
    fund_benchmarks = fund_benchmark_map(funds).select("amfi_code", "benchmark_used")
    return fund_benchmarks.join(fits, "amfi_code", "left").fillna(0, ["n_pairs"])


def fund_metrics(
    nav: DataFrame,
    benchmarks: DataFrame,
    funds: DataFrame,
    risk_free: float = RISK_FREE_RATE,
    periods: int = TRADING_DAYS,
    confidence: float = VAR_CONFIDENCE,
    min_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Compute nine return and risk metrics for each fund with at least ``min_days`` NAV rows.

    Metrics are rounded to two decimal places. The windows and the aggregation all partition by
    fund, so the NAV data is shuffled only once.
    """
    var, cvar = risk.tail_risk(confidence)
    agg_exprs = {
        **_return_metric_exprs(risk_free, periods),
        **_benchmark_metric_exprs(min_days, periods),
        "max_drawdown_pct": F.min("drawdown_pct"),
        "var_95_daily_pct": var,
        "cvar_95_daily_pct": cvar,
    }
    daily = with_index_returns(
        risk.with_return_ranks(risk.with_drawdown(nav)), benchmarks, funds
    )
    per_fund = daily.groupBy("amfi_code", "benchmark_used").agg(
        count("*").alias("n_rows"), *_alias_columns(agg_exprs)
    )
    return (
        per_fund.filter(col("n_rows") >= min_days)
        .join(funds, "amfi_code")
        .select(
            *FUND_LABEL_COLUMNS,
            "benchmark_used",
            *(round_half_even(col(name), 2).alias(name) for name in agg_exprs),
            "expense_ratio_pct",
        )
    )


def rolling_sharpe(
    nav: DataFrame,
    window: int = ROLLING_DAYS,
    risk_free: float = RISK_FREE_RATE,
    periods: int = TRADING_DAYS,
    codes: Sequence[str] | None = None,
    lowest_codes: int | None = None,
) -> DataFrame:
    """Compute the annualised Sharpe ratio over each fund's trailing ``window`` days.

    The ratio is null until the window is full, and when NAV is constant over the window. For
    charting, ``codes`` filters to specific funds and ``lowest_codes`` to the first N by AMFI code.
    """
    if codes is not None:
        nav = nav.filter(col("amfi_code").isin(list(codes)))
    if lowest_codes is not None:
        selected = (
            nav.select("amfi_code").distinct().orderBy("amfi_code").limit(lowest_codes)
        )
        nav = nav.join(selected, "amfi_code", "left_semi")
    moments = rolling_moments(
        nav.select("amfi_code", "date", RETURN_COL), "amfi_code", RETURN_COL, window
    )
    excess_return = col("mean") - risk_free * 100 / periods
    sharpe = try_divide(excess_return, col("deviation")) * math.sqrt(periods)
    return moments.select("amfi_code", "date", sharpe.alias("rolling_sharpe"))


def rolling_beta(
    nav: DataFrame,
    benchmarks: DataFrame,
    funds: DataFrame,
    window: int = ROLLING_DAYS,
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Compute beta and annualised tracking error over the last ``window`` paired daily returns."""
    paired = drop_null_rows(
        with_index_returns(nav, benchmarks, funds), RETURN_COL, INDEX_RETURN_COL
    )
    return_pairs = paired.select("amfi_code", "date", RETURN_COL, INDEX_RETURN_COL)
    fits = rolling_regression(
        return_pairs, "amfi_code", RETURN_COL, INDEX_RETURN_COL, window
    )
    return drop_null_rows(fits, "gap_deviation").select(
        "amfi_code",
        "date",
        col("slope").alias("beta"),
        (col("gap_deviation") * math.sqrt(periods)).alias("tracking_error_pct"),
    )


def trailing_returns(nav: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute one-month, one-year and annualised three-year returns at every month end.

    ``peer_rank`` is the percentile rank of the one-year return within the month and sub-category.
    """
    monthly = period_end_values(nav, "amfi_code", "nav", "month").toDF(
        "amfi_code", "month", "month_nav"
    )
    month_window = Window.partitionBy("amfi_code").orderBy(month_number("month"))

    def growth_factor(n_months: int) -> Column:
        base_nav = F.max("month_nav").over(
            month_window.rangeBetween(-n_months, -n_months)
        )
        return col("month_nav") / base_nav

    returns = monthly.select(
        "amfi_code",
        month_label("month").alias("month"),
        "month_nav",
        ((growth_factor(1) - 1) * 100).alias("return_1m_pct"),
        ((growth_factor(12) - 1) * 100).alias("return_1yr_pct"),
        ((F.pow(growth_factor(36), 1 / 3) - 1) * 100).alias("return_3yr_pct"),
    )
    peers = materialize(
        returns.join(funds.select("amfi_code", "sub_category"), "amfi_code")
    )
    ranked = with_rank_counts(peers, ["month", "sub_category"], "return_1yr_pct")
    return ranked.select(*returns.columns, percentile_rank().alias("peer_rank"))


def performance_persistence(nav: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute year-over-year transition counts and shares between peer quartiles.

    Funds are ranked by calendar-year return within their sub-category, and quartile 1 is the best.
    A fund's annual return requires a NAV on the last weekday of both that year and the prior year.
    """
    next_year_start = add_months(trunc("date", "year"), 12)
    year_end_nav = nav.filter(
        col("date") == latest_weekday(date_sub(next_year_start, 1))
    )
    annual_return = pct_change(col("nav"), lag("nav").over(date_window("amfi_code")))
    yearly = year_end_nav.select(
        "amfi_code", year("date").alias("nav_year"), annual_return.alias("gain")
    )
    peers = materialize(
        yearly.join(funds.select("amfi_code", "sub_category"), "amfi_code")
    )
    quartile = (5 - ceil(4 * percentile_rank())).cast("int")
    transitions = with_rank_counts(peers, ["nav_year", "sub_category"], "gain").select(
        "nav_year",
        lag(quartile)
        .over(date_window("amfi_code", "nav_year"))
        .alias("quartile_before"),
        quartile.alias("quartile"),
    )
    counts = (
        transitions.dropna()
        .groupBy(*transitions.columns)
        .agg(count("*").alias("n_funds"))
    )
    prior_quartile_size = F.sum("n_funds").over(
        Window.partitionBy("nav_year", "quartile_before")
    )
    return counts.withColumn("share_pct", 100 * col("n_funds") / prior_quartile_size)


def capture_ratios(
    nav: DataFrame,
    benchmarks: DataFrame,
    funds: DataFrame,
    min_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Compute each fund's upside and downside capture ratios, in percent.

    Each ratio is the fund's mean return divided by the benchmark's on the benchmark's up (or down)
    days. It is null if there are fewer than ``min_days`` such days.
    """
    fund_return = col(RETURN_COL)
    index_return = col(INDEX_RETURN_COL)
    agg_exprs = {}
    for direction, condition in (("up", index_return > 0), ("down", index_return < 0)):
        ratio = (
            100
            * F.sum(when(condition, fund_return))
            / F.sum(when(condition, index_return))
        )
        agg_exprs[f"{direction}_days"] = count_if(condition)
        agg_exprs[f"{direction}_capture_pct"] = when(
            count_if(condition) >= min_days, ratio
        )
    paired = drop_null_rows(
        with_index_returns(nav, benchmarks, funds), RETURN_COL, INDEX_RETURN_COL
    )
    return paired.groupBy("amfi_code", "benchmark_used").agg(*_alias_columns(agg_exprs))


def fund_style_regression(
    nav: DataFrame,
    benchmarks: DataFrame,
    factors: Mapping[str, str] = STYLE_FACTORS,
    min_days: int = TRADING_DAYS,
) -> DataFrame:
    """Estimate each fund's style factor exposures by least-squares regression of daily returns."""
    index_names = list(factors.values())
    index_returns = select_index_returns(benchmarks, index_names)
    pivoted = pivot(
        index_returns, "date", "index_name", "return_pct", index_names, strict=True
    )
    # Safe to broadcast: the pivoted table has at most one row per calendar day.
    daily = drop_null_rows(nav, RETURN_COL).join(
        broadcast(drop_null_rows(pivoted, *index_names)), "date"
    )
    fits = least_squares(daily, ["amfi_code"], RETURN_COL, factors)
    return fits.filter(col("n_rows") >= min_days).withColumnRenamed("n_rows", "n_days")


def _return_metric_exprs(risk_free: float, periods: int) -> dict[str, Column]:
    returns = col(RETURN_COL)
    return {
        "cagr_pct": finance.cagr_pct(col("nav"), col("date"), periods),
        "std_dev_ann_pct": finance.volatility_pct(returns, periods),
        "sharpe_ratio": finance.sharpe_ratio(returns, risk_free, periods),
        "sortino_ratio": finance.sortino_ratio(returns, risk_free, periods),
    }


def _benchmark_metric_exprs(min_pairs: int, periods: int) -> dict[str, Column]:
    return_cols = (col(RETURN_COL), col(INDEX_RETURN_COL))
    return {
        "alpha": finance.alpha_pct(*return_cols, min_pairs, periods),
        "beta": finance.beta(*return_cols, min_pairs),
    }


def _alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in exprs.items()]
