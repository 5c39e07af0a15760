"""Point-in-time scorecard backtest: quarter-end fund scores and their forward returns.

Daily NAV data is aggregated once, by fund and quarter. Quarterly counts, sums and co-moments merge
exactly (Chan, Golub and LeVeque, 1979), so the metrics at any quarter end are derived from running
totals over those aggregates. This avoids rescanning the daily data for each quarter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    max_by,
    min_by,
    regr_sxx,
    regr_sxy,
    sequence,
    sqrt,
    trunc,
    try_divide,
    when,
)

from navloom.analytics.benchmarks import with_index_returns
from navloom.analytics.performance import INDEX_RETURN_COL
from navloom.analytics.risk import RETURN_COL, with_drawdown
from navloom.analytics.scoring import fund_scores
from navloom.conventions import MIN_HISTORY_DAYS, RISK_FREE_RATE, TRADING_DAYS
from navloom.functions.numbers import pct_change, round_half_even
from navloom.operators.frames import drop_null_rows
from navloom.operators.ranking import percentile_rank, with_rank_counts
from navloom.operators.series import date_window, cumulative_window
from navloom.scratch import materialize

SCORE_KEY = ["as_of", "amfi_code"]
OUTPUT_METRICS = ("cagr_pct", "sharpe_ratio", "alpha", "max_drawdown_pct")
OUTCOME_COL = "next_year_return_pct"


def scorecard_backtest(
    nav: DataFrame,
    benchmarks: DataFrame,
    funds: DataFrame,
    risk_free: float = RISK_FREE_RATE,
    min_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Compute each fund's metrics, score and one-year forward return at every quarter end.

    Scores use only NAV data up to the as-of date and rank all funds with at least ``min_days`` of
    history by then. Closed funds are retained to avoid survivorship bias. The forward return is
    null if the fund had already closed or the following year is incomplete.
    """
    quarterly = materialize(_aggregate_by_quarter(nav, benchmarks, funds))
    snapshots = _forward_fill_quarter_ends(
        _cumulative_metrics(quarterly, risk_free, min_days), quarterly
    )
    expense_ratios = funds.select("amfi_code", "expense_ratio_pct")
    metrics = materialize(
        snapshots.filter(col("n_rows") >= min_days).join(expense_ratios, "amfi_code")
    )
    scored = metrics.join(fund_scores(metrics, within=["as_of"]), SCORE_KEY)
    return scored.select(*SCORE_KEY, *OUTPUT_METRICS, "fund_score", OUTCOME_COL)


def returns_by_score_band(backtest: DataFrame, n_bands: int = 5) -> DataFrame:
    """Average the score and forward return by as-of date and score quantile; band 1 is lowest."""
    complete_rows = drop_null_rows(backtest, "fund_score", OUTCOME_COL)
    band = ceil(percentile_rank() * n_bands).cast("int").alias("score_band")
    by_band = with_rank_counts(complete_rows, ["as_of"], "fund_score").groupBy(
        "as_of", band
    )
    avg_exprs = [avg(name).alias(f"avg_{name}") for name in ("fund_score", OUTCOME_COL)]
    return by_band.agg(count("*").alias("n_funds"), *avg_exprs)


def _aggregate_by_quarter(
    nav: DataFrame, benchmarks: DataFrame, funds: DataFrame
) -> DataFrame:
    """Aggregate daily NAV data into mergeable statistics per fund and quarter.

    In column suffixes, ``r`` is all fund returns; ``y`` and ``x`` are the fund and index returns
    on days when both are present.
    """
    r = col(RETURN_COL)
    x = when(r.isNotNull(), col(INDEX_RETURN_COL))
    agg_exprs = {
        "n_rows": count("*"),
        "last_date": F.max("date"),
        "first_nav": min_by("nav", "date"),
        "last_nav": max_by("nav", "date"),
        "drawdown_pct": F.min("drawdown_pct"),
        "sum_y": F.sum(when(x.isNotNull(), r)),
        "moment_xy": regr_sxy(r, x),
    }
    for suffix, value in {"r": r, "x": x}.items():
        agg_funcs = {"n": count, "sum": F.sum, "min": F.min, "max": F.max}
        agg_exprs |= {
            f"{stat}_{suffix}": agg_func(value) for stat, agg_func in agg_funcs.items()
        }
        agg_exprs[f"moment_{suffix}{suffix}"] = regr_sxx(value, value)
    daily = with_index_returns(with_drawdown(nav), benchmarks, funds)
    by_quarter = daily.groupBy("amfi_code", trunc("date", "quarter").alias("quarter"))
    return by_quarter.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))


def _cumulative_metrics(
    quarterly: DataFrame, risk_free: float, min_pairs: int
) -> DataFrame:
    """Compute rounded metrics over each fund's full NAV history through each quarter."""
    running_window = cumulative_window("amfi_code", "quarter")
    prior_window = date_window("amfi_code", "quarter").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def running_sum(value: Column | str) -> Column:
        return F.sum(value).over(running_window)

    def has_variance(suffix: str) -> Column:
        return F.min(f"min_{suffix}").over(running_window) < F.max(
            f"max_{suffix}"
        ).over(running_window)

    def comoment_increment(pair: str, count_col: str) -> Column:
        """Return the quarter's co-moment plus a correction for the shift from the prior means."""
        n = col(count_col)
        n_prior = F.sum(count_col).over(prior_window)
        delta_a, delta_b = (
            try_divide(sum_col, n)
            - try_divide(F.sum(sum_col).over(prior_window), n_prior)
            for sum_col in (f"sum_{suffix}" for suffix in pair)
        )
        correction = delta_a * delta_b * try_divide(n * n_prior, n + n_prior)
        return col(f"moment_{pair}") + coalesce(correction, lit(0.0))

    n_rows = running_sum("n_rows")
    n_returns = running_sum("n_r")
    n_pairs = running_sum("n_x")
    growth_factor = try_divide("last_nav", first("first_nav").over(running_window))
    excess_return = (
        try_divide(running_sum("sum_r"), n_returns) * TRADING_DAYS - risk_free * 100
    )
    volatility = sqrt(try_divide(running_sum("rr"), n_returns - 1)) * math.sqrt(
        TRADING_DAYS
    )
    beta = try_divide(running_sum("xy"), running_sum("xx"))
    intercept = try_divide(running_sum("sum_y") - beta * running_sum("sum_x"), n_pairs)
    metrics = {
        "cagr_pct": when(
            n_rows > 1, (F.pow(growth_factor, TRADING_DAYS / n_rows) - 1) * 100
        ),
        "sharpe_ratio": when(has_variance("r"), try_divide(excess_return, volatility)),
        "alpha": when(
            (n_pairs >= min_pairs) & has_variance("x"), intercept * TRADING_DAYS
        ),
        "max_drawdown_pct": F.min("drawdown_pct").over(running_window),
    }
    count_cols = {"rr": "n_r", "xx": "n_x", "xy": "n_x"}
    increments = {
        pair: comoment_increment(pair, count_col)
        for pair, count_col in count_cols.items()
    }
    return quarterly.withColumns(increments).select(
        "amfi_code",
        "quarter",
        "last_nav",
        "last_date",
        n_rows.alias("n_rows"),
        *(round_half_even(metric, 2).alias(name) for name, metric in metrics.items()),
    )


def _forward_fill_quarter_ends(metrics: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Forward-fill metrics to every quarter end and add the one-year forward return.

    Rows extend to the latest NAV date across all funds, so closed funds keep their final metrics.
    """
    horizon, as_of = col("horizon"), col("as_of")
    valid_to = coalesce(
        lead("quarter").over(date_window("amfi_code", "quarter")) - 1, horizon
    )
    last_nav_date = F.max("last_date").over(Window.partitionBy("amfi_code"))
    next_year_nav = lead("last_nav", 4).over(date_window("amfi_code", "as_of"))
    forward_return = when(
        as_of < col("closed_on"), pct_change(next_year_nav, col("last_nav"))
    )
    return (
        metrics.withColumn("horizon", quarterly.select(F.max("last_date")).scalar())
        .withColumns({"until": valid_to, "closed_on": last_nav_date})
        .withColumn(
            "start", explode(sequence("quarter", "until", F.expr("INTERVAL 3 MONTHS")))
        )
        .withColumn("as_of", add_months("start", 3) - 1)
        .filter(as_of <= horizon)
        .select(
            *SCORE_KEY, "n_rows", *OUTPUT_METRICS, forward_return.alias(OUTCOME_COL)
        )
    )
