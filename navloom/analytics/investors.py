"""Investor behaviour analytics: cohorts and SIP continuity.

Transactions can be heavily skewed towards one investor, such as a pooled account. Every analysis
therefore pre-aggregates each investor's rows by day, month or fund before aggregating by investor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from navloom.conventions import AT_RISK_GAP_DAYS, MIN_INSTALMENTS, SIP
from navloom.functions.dates import max_gap_days, month_label, month_number, month_start
from navloom.functions.numbers import (
    as_decimal,
    decimal_overflow_value,
    round_ratio_half_even,
)
from navloom.operators.frames import drop_null_rows
from navloom.operators.joins import lookup
from navloom.operators.series import days_since_previous, cumulative_window
from navloom.scratch import materialize

TRANSACTION_DATE_COL = "transaction_date"
SEGMENT_ATTRIBUTES = ("state", "city_tier", "age_group", "payment_mode", "kyc_status")


def is_sip() -> Column:
    """Return a predicate that matches SIP instalments."""
    return col("transaction_type") == SIP


def filter_sip_instalments(transactions: DataFrame) -> DataFrame:
    """Keep SIP instalments with a non-null ``investor_id``, across all funds."""
    return drop_null_rows(transactions.filter(is_sip()), "investor_id")


def investor_cohorts(transactions: DataFrame) -> DataFrame:
    """Summarise SIP activity by cohort, the year of an investor's first transaction of any type.

    The top fund has the cohort's largest SIP total. Ties are broken by the smallest fund code.
    """
    per_investor_fund = materialize(
        drop_null_rows(transactions, "investor_id")
        .groupBy("investor_id", "amfi_code")
        .agg(
            F.min(TRANSACTION_DATE_COL).alias("first_date"),
            count_if(is_sip()).alias("n_sips"),
            F.sum(when(is_sip(), as_decimal(col("amount_inr")))).alias("sip_inr"),
            F.sum(when(is_sip(), decimal_overflow_value(col("amount_inr")))).alias(
                "huge_inr"
            ),
        )
    )
    has_sips = col("n_sips") > 0
    # Attribute each investor to just one of their SIP funds so that per-fund counts are additive.
    investors = per_investor_fund.groupBy("investor_id").agg(
        year(F.min("first_date")).alias("cohort_year"),
        F.min(when(has_sips, col("amfi_code"))).alias("counted_under"),
    )
    per_fund = (
        lookup(
            per_investor_fund.filter(has_sips),
            drop_null_rows(investors, "cohort_year"),
            ["investor_id"],
        )
        .groupBy("cohort_year", "amfi_code")
        .agg(
            F.sum("n_sips").alias("n_sips"),
            F.sum("sip_inr").alias("sip_inr"),
            F.sum("huge_inr").alias("huge_inr"),
            count_if(col("amfi_code") == col("counted_under")).alias("investors"),
        )
    )
    cohort_total = F.sum("sip_inr").cast("double") + F.sum("huge_inr")
    fund_total = col("sip_inr").cast("double") + col("huge_inr")
    top_fund = F.min(struct(-fund_total, -col("sip_inr"), "amfi_code"))["amfi_code"]
    return per_fund.groupBy("cohort_year").agg(
        (cohort_total / F.sum("n_sips")).alias("avg_sip_amount"),
        cohort_total.alias("total_invested"),
        F.sum("investors").alias("investor_count"),
        top_fund.alias("top_fund_amfi_code"),
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that pays a SIP instalment in each later month."""
    investor_months = (
        drop_null_rows(transactions, "investor_id", TRANSACTION_DATE_COL)
        .groupBy("investor_id", month_start(TRANSACTION_DATE_COL).alias("month"))
        .agg(bool_or(is_sip()).alias("paid"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("investor_id")))
    )
    cohort_months = investor_months.groupBy("cohort", "month").agg(
        count("*").alias("seen"), count_if("paid").alias("active_investors")
    )
    # Every member transacts in the cohort's first month, so the maximum count is the cohort size.
    with_cohort_size = cohort_months.withColumn(
        "cohort_size", F.max("seen").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.filter(col("active_investors") > 0).select(
        month_label("cohort").alias("cohort_month"),
        (month_number("month") - month_number("cohort")).alias("months_since"),
        "cohort_size",
        "active_investors",
        (100 * col("active_investors") / col("cohort_size")).alias("retention_pct"),
    )


def sip_continuity(
    transactions: DataFrame,
    min_sips: int = MIN_INSTALMENTS,
    gap_days: int = AT_RISK_GAP_DAYS,
) -> DataFrame:
    """Compute each regular investor's instalment gaps; a gap over ``gap_days`` flags them at risk.

    Time since the last instalment is ignored. Use :func:`sip_streaks` to find lapsed investors.
    """
    return _compute_continuity(transactions, min_sips, gap_days, ())


def sip_at_risk_rate(continuity: DataFrame) -> DataFrame:
    """Return one row with the regular investor count and at-risk share (zero for empty input)."""
    return continuity.agg(*_at_risk_aggs())


def at_risk_by_segment(
    transactions: DataFrame,
    attributes: Sequence[str] = SEGMENT_ATTRIBUTES,
    min_sips: int = MIN_INSTALMENTS,
    gap_days: int = AT_RISK_GAP_DAYS,
) -> DataFrame:
    """Compute the at-risk share of regular investors by attribute, as of their latest instalment."""
    # Partial aggregation buffers are much wider than the input rows, so shuffle by investor first.
    rebalanced = filter_sip_instalments(transactions).hint("rebalance", "investor_id")
    investors = _compute_continuity(rebalanced, min_sips, gap_days, attributes)
    segments = investors.unpivot("at_risk", list(attributes), "attribute", "segment")
    return segments.groupBy("attribute", "segment").agg(*_at_risk_aggs())


def sip_streaks(transactions: DataFrame, gap_days: int = AT_RISK_GAP_DAYS) -> DataFrame:
    """Sessionize each investor's instalments into streaks with gaps of at most ``gap_days``.

    A streak is ongoing if it ends within ``gap_days`` of the latest instalment in the dataset.
    """
    instalments = drop_null_rows(
        filter_sip_instalments(transactions), TRANSACTION_DATE_COL
    )
    daily_totals = instalments.groupBy("investor_id", TRANSACTION_DATE_COL).agg(
        count("*").alias("n_sips"), F.sum("amount_inr").alias("amount_inr")
    )
    with_breaks = daily_totals.withColumn(
        "is_break", days_since_previous("investor_id", TRANSACTION_DATE_COL) > gap_days
    )
    streaks = (
        with_breaks.withColumn(
            "streak",
            count_if("is_break").over(
                cumulative_window("investor_id", TRANSACTION_DATE_COL)
            ),
        )
        .groupBy("investor_id", "streak")
        .agg(
            F.min(TRANSACTION_DATE_COL).alias("start_date"),
            F.max(TRANSACTION_DATE_COL).alias("end_date"),
            F.sum("n_sips").alias("sip_count"),
            F.sum("amount_inr").alias("total_inr"),
        )
    )
    latest_date = instalments.select(F.max(TRANSACTION_DATE_COL)).scalar()
    return streaks.drop("streak").withColumn(
        "ongoing", datediff(latest_date, "end_date") <= gap_days
    )


def _compute_continuity(
    transactions: DataFrame, min_sips: int, gap_days: int, attributes: Sequence[str]
) -> DataFrame:
    """Compute each regular investor's gaps and the attributes of their latest dated instalment."""
    sip_date = col(TRANSACTION_DATE_COL)

    def get_latest_value(name: str) -> Column:
        sort_key = struct(-unix_date(sip_date), isnull(name), name)
        return F.min(when(sip_date.isNotNull(), sort_key))[name].alias(name)

    # collect_set is bounded by the number of calendar days. Same-day instalments have a gap of 0.
    n_gaps = count(sip_date) - 1
    span_days = datediff(F.max(sip_date), F.min(sip_date))
    longest_gap = when(n_gaps > 0, max_gap_days(sort_array(collect_set(sip_date))))
    investors = (
        filter_sip_instalments(transactions)
        .groupBy("investor_id")
        .agg(
            count("*").alias("sip_count"),
            round_ratio_half_even(span_days, n_gaps, 1).alias("avg_gap_days"),
            longest_gap.alias("max_gap_days"),
            coalesce(longest_gap > gap_days, lit(False)).alias("at_risk"),
            *map(get_latest_value, attributes),
        )
    )
    return investors.filter(col("sip_count") >= min_sips)


def _at_risk_aggs() -> list[Column]:
    n_investors = count("*")
    n_at_risk = count_if("at_risk")
    return [
        n_investors.alias("investors"),
        n_at_risk.alias("at_risk_investors"),
        coalesce(try_divide(100 * n_at_risk, n_investors), lit(0.0)).alias(
            "at_risk_pct"
        ),
    ]
