"""Market index returns and the mapping from funds to benchmark indices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from navloom.functions.numbers import pct_change
from navloom.operators.frames import pivot, drop_null_rows
from navloom.operators.series import date_window, forward_fill_daily

# Supported index series, and the fallback index for unmapped benchmarks.
INDEX_NAMES = (
    "NIFTY50",
    "NIFTY100",
    "NIFTY500",
    "NIFTY_MIDCAP150",
    "BSE_SMALLCAP",
    "CRISIL_GILT",
    "CRISIL_LIQUID",
)
MARKET_INDEX = "NIFTY100"

# Maps a fund's stated benchmark to the closest available index series.
BENCHMARK_SERIES = {
    "NIFTY 50 TRI": "NIFTY50",
    "NIFTY 100 TRI": "NIFTY100",
    "NIFTY Large Midcap 250 TRI": "NIFTY100",
    "NIFTY 500 TRI": "NIFTY500",
    "NIFTY Midcap 150 TRI": "NIFTY_MIDCAP150",
    "NIFTY Midcap 50 TRI": "NIFTY_MIDCAP150",
    "BSE 250 SmallCap TRI": "BSE_SMALLCAP",
    "CRISIL Dynamic Gilt Index": "CRISIL_GILT",
    "CRISIL Liquid Fund AI Index": "CRISIL_LIQUID",
    "CRISIL Short Term Bond Index": "CRISIL_LIQUID",
}


def fund_benchmark_map(
    funds: DataFrame, index_by_benchmark: Mapping[str, str] = BENCHMARK_SERIES
) -> DataFrame:
    """Map each fund's stated benchmark to an index series, defaulting to ``MARKET_INDEX``."""
    index_map = map_from_arrays(
        lit(list(index_by_benchmark)), lit(list(index_by_benchmark.values()))
    )
    mapped_index = try_element_at(index_map, col("benchmark"))
    return funds.select(
        "amfi_code",
        "benchmark",
        coalesce(mapped_index, lit(MARKET_INDEX)).alias("benchmark_used"),
        mapped_index.isNull().alias("is_default"),
    )


def benchmark_returns(benchmarks: DataFrame, fill: bool = True) -> DataFrame:
    """Compute each index's close and percent return for every date on which any index has a close.

    Missing closes are forward-filled with a zero return, including after the index's last date.
    Before its first close, or when ``fill`` is false, both values are null on missing dates.
    """
    closes = drop_null_rows(benchmarks, "index_name", "date")
    date_range = closes.select(array(F.min("date"), F.max("date"))).scalar()
    daily_closes = forward_fill_daily(
        closes, "index_name", "close_value", (date_range[0], date_range[1])
    )
    close = col("close_value")
    return_pct = col("change_pct")
    if not fill:
        close = when(col("as_of") == col("date"), close)
        return_pct = pct_change(close, lag(close).over(date_window("index_name")))
    return daily_closes.join(closes.select("date"), "date", "left_semi").select(
        "index_name", "date", close.alias("close_value"), return_pct.alias("return_pct")
    )


def select_index_returns(
    benchmarks: DataFrame, index_names: Sequence[str]
) -> DataFrame:
    """Select the non-null returns of the given indices, with at most one row per index and date."""
    returns = drop_null_rows(benchmark_returns(benchmarks), "return_pct")
    return returns.filter(col("index_name").isin(*index_names)).drop("close_value")


def with_index_returns(
    nav: DataFrame,
    benchmarks: DataFrame,
    funds: DataFrame,
    index_by_benchmark: Mapping[str, str] = BENCHMARK_SERIES,
) -> DataFrame:
    """Add the fund's ``benchmark_used`` and its ``index_return_pct``, joined on the exact date."""
    index_names = sorted({MARKET_INDEX, *index_by_benchmark.values()})
    returns = select_index_returns(benchmarks, index_names).toDF(
        "benchmark_used", "date", "index_return_pct"
    )
    fund_benchmarks = fund_benchmark_map(funds, index_by_benchmark).select(
        "amfi_code", "benchmark_used"
    )
    # Safe to broadcast: at most one row per selected index and day, however many the source has.
    joined = nav.join(fund_benchmarks, "amfi_code").join(
        broadcast(returns), ["benchmark_used", "date"], "left"
    )
    return joined.select(*nav.columns, "benchmark_used", "index_return_pct")


def benchmark_trend(
    benchmarks: DataFrame, index_names: Sequence[str] = INDEX_NAMES
) -> DataFrame:
    """Pivot the closes to one column per given index, ordered by date. Gaps are not filled."""
    closes = drop_null_rows(benchmarks, "index_name", "date")
    pivoted = pivot(closes, "date", "index_name", "close_value", index_names)
    return pivoted.toDF(*map(str.lower, pivoted.columns)).orderBy("date")
