"""Source tables for the exploratory and performance charts, usable with any plotting tool."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    map_from_arrays,
    struct,
    substring,
    when,
)
from pyspark.sql.types import NumericType

from navloom.analytics.benchmarks import MARKET_INDEX
from navloom.analytics.scoring import best_score_first
from navloom.functions.numbers import round_ratio_half_even
from navloom.operators import distributions, regression
from navloom.operators.frames import columns_of_type, drop_null_rows, value_counts
from navloom.operators.grouping import count_distinct_rows
from navloom.operators.ranking import top_k
from navloom.operators.series import rebase_to_100
from navloom.scratch import materialize

FUND_ATTRIBUTES = ("fund_house", "category", "sub_category", "risk_category")

# Number of histogram bins for each charted vendor metric.
HISTOGRAM_BINS = {"expense_ratio_pct": 15, "sharpe_ratio": 20}

# Legend label for the market index, and the maximum length of a fund's label.
MARKET_LABEL = "NIFTY 100 (Benchmark)"
LABEL_LENGTH = 35


def fund_counts(
    funds: DataFrame, attributes: Sequence[str] = FUND_ATTRIBUTES
) -> DataFrame:
    """Count the funds for each value of each attribute, most frequent first."""
    counts = value_counts(funds, attributes, ("attribute", "label", "n_funds"))
    return counts.orderBy("attribute", desc("n_funds"), "label")


def metric_histograms(
    performance: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram for each vendor metric in ``bins``."""
    metric_values = performance.unpivot([], list(bins), "metric", "value")
    return distributions.histogram(
        metric_values, ["metric"], "value", _bin_count_for_metric(bins)
    )


def metric_density_curves(
    performance: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the density curves that overlay :func:`metric_histograms`."""
    metric_values = performance.unpivot([], list(bins), "metric", "value")
    return distributions.density_curve(
        metric_values, ["metric"], "value", _bin_count_for_metric(bins)
    )


def top_5yr_returns(performance: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` funds by vendor-reported five-year return."""
    sort_order = [
        desc("return_5yr_pct"),
        asc("amfi_code"),
        asc_nulls_last("scheme_name"),
    ]
    return top_k(
        performance.select("amfi_code", "scheme_name", "return_5yr_pct"), k, sort_order
    )


def risk_return_points(performance: DataFrame) -> DataFrame:
    """Select each fund's vendor-reported volatility, five-year return, Sharpe ratio and AUM."""
    return performance.select(
        "amfi_code",
        "scheme_name",
        "std_dev_ann_pct",
        "return_5yr_pct",
        "sharpe_ratio",
        "aum_crore",
    )


def correlation_matrix(performance: DataFrame) -> DataFrame:
    """Compute the pairwise correlations of the numeric vendor metrics."""
    return regression.correlation_matrix(
        performance, columns_of_type(performance, NumericType)
    )


def avg_nav_trend(nav: DataFrame) -> DataFrame:
    """Compute the unweighted mean NAV across all funds for each date."""
    return nav.groupBy("date").agg(
        avg("nav").alias("avg_nav"), F.count("nav").alias("n_funds")
    )


def sip_inflow_trend(sip_industry: DataFrame) -> DataFrame:
    """Return industry SIP inflows, ordered by month."""
    return sip_industry.select("month", "sip_inflow_crore").orderBy(
        asc_nulls_last("month")
    )


def category_net_inflows(category_flows: DataFrame) -> DataFrame:
    """Sum industry net inflows by category, largest first."""
    total = coalesce(F.sum("net_inflow_crore"), lit(0.0)).alias("net_inflow_crore")
    totals = drop_null_rows(category_flows, "category").groupBy("category").agg(total)
    return totals.orderBy(desc("net_inflow_crore"), "category")


def transaction_type_share(
    transactions: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Compute each transaction type's share of the transactions with a non-null type.

    ``n_rows`` is an approximate row count used only to size tasks. Pass it to avoid a ``count()``.
    """
    n_rows = transactions.count() if n_rows is None else n_rows
    # Cleaning keeps unknown types, so the column's cardinality can be as high as the row count.
    by_type = count_distinct_rows(
        transactions.select("transaction_type"), n_rows, "num_transactions"
    )
    counts = materialize(drop_null_rows(by_type, "transaction_type"))
    total = counts.select(F.sum("num_transactions")).scalar()
    share = round_ratio_half_even(100 * col("num_transactions"), total, 1)
    return counts.withColumn("share_pct", share)


def sector_allocation(holdings: DataFrame) -> DataFrame:
    """Sum portfolio weights by non-null sector across all funds, largest first."""
    total = F.sum("weight_pct").alias("total_weight_pct")
    totals = drop_null_rows(holdings, "sector").groupBy("sector").agg(total)
    return totals.orderBy(desc("total_weight_pct"), "sector")


def alpha_beta_points(metrics: DataFrame) -> DataFrame:
    """Select each fund's computed alpha and beta, along with its category."""
    return metrics.select("amfi_code", "alpha", "beta", "category")


def cagr_box_stats(metrics: DataFrame) -> DataFrame:
    """Return box plot statistics of the computed CAGR for each category."""
    stats = distributions.box_stats(metrics, ["category"], "cagr_pct")
    return stats.withColumnRenamed("n_values", "n_funds")


def top_funds_vs_benchmark(
    nav: DataFrame, benchmarks: DataFrame, scorecard: DataFrame, k: int = 5
) -> DataFrame:
    """Rebase the top ``k`` funds by score and the market index to 100, each on its first date."""
    label = substring("scheme_name", 1, LABEL_LENGTH)
    labels = dict(
        scorecard.orderBy(*best_score_first()).select("amfi_code", label).take(k)
    )
    label_map = map_from_arrays(
        *(lit(list(items)).cast("array<string>") for items in (labels, labels.values()))
    )
    # Filtering on literal codes lets predicate pushdown skip all other funds at the scan.
    top_funds = nav.filter(col("amfi_code").isin(list(labels))).select(
        "amfi_code", label_map[col("amfi_code")], "date", "nav"
    )
    market = drop_null_rows(
        benchmarks.filter(col("index_name") == MARKET_INDEX), "date"
    ).select("index_name", lit(MARKET_LABEL), "date", "close_value")
    price_series = top_funds.union(market).toDF("series", "label", "date", "level")
    return price_series.withColumn(
        "indexed_value", rebase_to_100("series", "level")
    ).drop("level")


def universe_summary(funds: DataFrame, performance: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for the fund list and the vendor metrics."""
    vendor_stats = struct(
        *(
            avg(name).alias(f"avg_{name}")
            for name in ("expense_ratio_pct", "sharpe_ratio", "beta", "alpha")
        ),
        F.max("return_5yr_pct").alias("max_return_5yr_pct"),
        F.min("return_5yr_pct").alias("min_return_5yr_pct"),
    )
    fund_stats = funds.agg(
        F.count("*").alias("total_funds"),
        count_distinct("fund_house").alias("fund_houses"),
        count_distinct("category").alias("categories"),
        count_distinct("sub_category").alias("sub_categories"),
    )
    summary = fund_stats.withColumn(
        "supplied", performance.select(vendor_stats).scalar()
    )
    return summary.select(*fund_stats.columns, "supplied.*")


def _bin_count_for_metric(bins: Mapping[str, int]) -> Column:
    return coalesce(
        *(when(col("metric") == name, count) for name, count in bins.items())
    )
