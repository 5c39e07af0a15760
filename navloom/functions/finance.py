"""Return and risk metrics as aggregate expressions over a single daily time series.

Returns are daily percentages. Metrics that cannot be computed are null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    least,
    max_by,
    min_by,
    regr_count,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from navloom.conventions import RISK_FREE_RATE, TRADING_DAYS, VAR_CONFIDENCE
from navloom.functions.aggregates import (
    deviation,
    quantile_position,
    ranked_quantile,
    has_distinct_values,
)


def cagr_pct(price: Column, day: Column, periods: int = TRADING_DAYS) -> Column:
    """Compute CAGR from the earliest to the latest price, assuming ``periods`` rows per year."""
    growth_factor = try_divide(max_by(price, day), min_by(price, day))
    n_rows = count("*")
    return when(n_rows > 1, (F.pow(growth_factor, periods / n_rows) - 1) * 100)


def volatility_pct(return_pct: Column, periods: int = TRADING_DAYS) -> Column:
    """Compute the annualised standard deviation of returns."""
    return deviation(return_pct) * math.sqrt(periods)


def sharpe_ratio(
    return_pct: Column, risk_free: float = RISK_FREE_RATE, periods: int = TRADING_DAYS
) -> Column:
    """Compute the annualised excess return over the risk-free rate, divided by volatility."""
    excess_return = _excess_return_pct(return_pct, risk_free, periods)
    return try_divide(excess_return, volatility_pct(return_pct, periods))


def sortino_ratio(
    return_pct: Column, risk_free: float = RISK_FREE_RATE, periods: int = TRADING_DAYS
) -> Column:
    """Compute the annualised excess return divided by downside volatility.

    Downside volatility is the annualised standard deviation of the negative returns around their
    own mean.
    """
    excess_return = _excess_return_pct(return_pct, risk_free, periods)
    return try_divide(
        excess_return, volatility_pct(when(return_pct < 0, return_pct), periods)
    )


def beta(return_pct: Column, index_pct: Column, min_pairs: int) -> Column:
    """Compute the slope of the OLS regression of returns on index returns."""
    slope = regr_slope(return_pct, index_pct)
    return when(_can_regress(return_pct, index_pct, min_pairs), slope)


def alpha_pct(
    return_pct: Column, index_pct: Column, min_pairs: int, periods: int = TRADING_DAYS
) -> Column:
    """Compute the annualised OLS intercept against index returns, with no risk-free adjustment."""
    intercept = regr_intercept(return_pct, index_pct)
    return when(_can_regress(return_pct, index_pct, min_pairs), intercept * periods)


def tail_probability(confidence: float) -> float:
    """Return ``1 - confidence``, rounded to remove floating-point error (``1 - 0.95 != 0.05``)."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    return round(1 - confidence, 12)


def value_at_risk(
    return_pct: Column,
    n_below: Column,
    n_returns: Column,
    confidence: float = VAR_CONFIDENCE,
) -> Column:
    """Compute historical VaR from returns ranked within their series. Losses are negative."""
    return ranked_quantile(return_pct, n_below, n_returns, tail_probability(confidence))


def expected_shortfall(
    return_pct: Column,
    n_below: Column,
    n_returns: Column,
    confidence: float = VAR_CONFIDENCE,
) -> Column:
    """Compute the mean of the returns at or below VaR, including ties.

    Tail membership depends only on rank, so VaR and expected shortfall share a single pass.
    """
    in_tail = n_below <= quantile_position(n_returns, tail_probability(confidence))
    threshold = value_at_risk(return_pct, n_below, n_returns, confidence)
    return least(avg(when(in_tail, return_pct)), threshold)


def _excess_return_pct(return_pct: Column, risk_free: float, periods: int) -> Column:
    return avg(return_pct) * periods - risk_free * 100


def _can_regress(return_pct: Column, index_pct: Column, min_pairs: int) -> Column:
    has_min_pairs = regr_count(return_pct, index_pct) >= min_pairs
    return has_min_pairs & has_distinct_values(when(return_pct.isNotNull(), index_pct))
