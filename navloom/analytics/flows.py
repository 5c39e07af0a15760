"""Cash flow aggregations by fund, category, state and fund house, with industry comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    getbit,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    sequence,
    when,
    year,
)

from navloom.analytics.investors import TRANSACTION_DATE_COL, is_sip
from navloom.conventions import FLOW_TYPES, LUMPSUM, REDEMPTION, RUPEES_PER_CRORE, SIP
from navloom.functions.aggregates import distinct_sketch, sum_if
from navloom.functions.dates import month_label, month_number, month_start, week_start
from navloom.functions.numbers import pct_change
from navloom.operators.frames import drop_null_rows
from navloom.operators.grouping import repartition_for_grouping
from navloom.operators.joins import hash_lookup, lookup
from navloom.operators.ranking import n_above, with_rank_counts
from navloom.operators.series import date_window, cumulative_window
from navloom.scratch import materialize

WEEKLY_KEY = ("amfi_code", "week_start", "transaction_type")
CUBE_DIMENSIONS = ("transaction_year", "state", "age_group", "transaction_type")

# Spark sizes tasks by their input and cannot anticipate that each cell explodes into 16 rows.
CUBE_CELLS_PER_TASK = 25_000


def filter_cash_flows(transactions: DataFrame) -> DataFrame:
    """Keep purchases and redemptions. Switches and other types are not external cash flows."""
    return transactions.filter(col("transaction_type").isin(*FLOW_TYPES))


def signed_flow(value: Column) -> Column:
    """Return ``value`` negated for redemptions and unchanged for purchases."""
    return when(col("transaction_type") == REDEMPTION, -value).otherwise(value)


def totals_by_type() -> list[Column]:
    """Return the aggregate expressions ``sip_inr``, ``lumpsum_inr`` and ``redemption_inr``."""
    return [
        sum_if(col("transaction_type") == flow_type, col("amount_inr")).alias(
            f"{flow_type.lower()}_inr"
        )
        for flow_type in (SIP, LUMPSUM, REDEMPTION)
    ]


def fund_monthly_flows(transactions: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Compute each fund's monthly purchases, redemptions, net inflow, running total and investors.

    ``n_rows`` is an approximate row count used only to size tasks. Pass it to avoid a ``count()``.
    """
    n_rows = transactions.count() if n_rows is None else n_rows
    cash_flows = drop_null_rows(
        filter_cash_flows(transactions), TRANSACTION_DATE_COL
    ).withColumn("month", month_start(TRANSACTION_DATE_COL))
    # The distinct investor count creates nearly one aggregation group per transaction.
    monthly_totals = (
        repartition_for_grouping(
            cash_flows, n_rows, "amfi_code", "month", "investor_id"
        )
        .groupBy("amfi_code", "month")
        .agg(*totals_by_type(), count_distinct("investor_id").alias("investors"))
    )
    net_inflow = col("sip_inr") + col("lumpsum_inr") - col("redemption_inr")
    return monthly_totals.select(
        "amfi_code",
        month_label("month").alias("month"),
        "sip_inr",
        "lumpsum_inr",
        "redemption_inr",
        net_inflow.alias("net_inflow_inr"),
        F.sum(net_inflow)
        .over(cumulative_window("amfi_code", "month"))
        .alias("cumulative_net_inr"),
        "investors",
    )


def weekly_fund_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count and amount by fund, week and type, excluding null dates."""
    with_week = drop_null_rows(transactions, TRANSACTION_DATE_COL).withColumn(
        "week_start", week_start(TRANSACTION_DATE_COL)
    )
    return with_week.groupBy(*WEEKLY_KEY).agg(*_count_and_amount_aggs())


def category_flows_vs_industry(
    transactions: DataFrame, funds: DataFrame, category_flows: DataFrame
) -> DataFrame:
    """Compare each sub-category's monthly net inflow with the published industry figure."""
    sub_categories = drop_null_rows(funds, "sub_category").select(
        "amfi_code", "sub_category"
    )
    cash_flows = drop_null_rows(
        filter_cash_flows(transactions), TRANSACTION_DATE_COL
    ).select(
        "amfi_code",
        month_start(TRANSACTION_DATE_COL).alias("month"),
        signed_flow(col("amount_inr")).alias("net_inr"),
    )
    # Join before aggregating so the number of groups per task does not grow with the fund count.
    own_flows = (
        hash_lookup(cash_flows, sub_categories, ["amfi_code"])
        .groupBy("month", "sub_category")
        .agg((F.sum("net_inr") / RUPEES_PER_CRORE).alias("own_net_crore"))
        .withColumn("month", month_label("month"))
    )
    industry_flows = (
        drop_null_rows(category_flows, "month", "category")
        .groupBy("month", col("category").alias("sub_category"))
        .agg(F.sum("net_inflow_crore").alias("industry_net_crore"))
    )
    return own_flows.join(industry_flows, ["month", "sub_category"], "full")


def sip_growth_vs_industry(
    transactions: DataFrame, sip_industry: DataFrame
) -> DataFrame:
    """Compute each state's monthly SIP inflow and year-over-year growth, with industry growth."""
    monthly_totals = (
        drop_null_rows(transactions.filter(is_sip()), TRANSACTION_DATE_COL)
        .groupBy("state", month_start(TRANSACTION_DATE_COL).alias("month"))
        .agg(F.sum("amount_inr").alias("sip_inr"))
    )
    prior_year_window = (
        Window.partitionBy("state")
        .orderBy(month_number("month"))
        .rangeBetween(-12, -12)
    )
    state_growth = monthly_totals.select(
        "state",
        month_label("month").alias("month"),
        "sip_inr",
        pct_change(col("sip_inr"), F.max("sip_inr").over(prior_year_window)).alias(
            "growth_pct"
        ),
    )
    industry_growth = avg("yoy_growth_pct").alias("industry_growth_pct")
    return lookup(
        state_growth,
        sip_industry.groupBy("month").agg(industry_growth),
        ["month"],
        "left",
    )


def transaction_cube(transactions: DataFrame) -> DataFrame:
    """Compute counts, amounts and exact distinct investors for every grouping set of the cube.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first as the highest bit.

    Rows are pre-aggregated per investor and cell, repartitioned by investor and only then exploded
    into the grouping sets. Unlike ``cube``, this avoids shuffling the expanded rows.
    """
    cells = materialize(
        transactions.withColumn("transaction_year", year(TRANSACTION_DATE_COL))
        .groupBy("investor_id", *CUBE_DIMENSIONS)
        .agg(*_count_and_amount_aggs())
    )
    cells = cells.repartition(cells.count() // CUBE_CELLS_PER_TASK + 1, "investor_id")
    grouping_ids = explode(sequence(lit(0), lit(2 ** len(CUBE_DIMENSIONS) - 1)))
    masked_dimensions = {
        name: when(getbit("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    totals = [
        F.sum(name).alias(name) for name in ("num_transactions", "total_amount_inr")
    ]
    return (
        cells.withColumn("rolled_up", grouping_ids)
        .withColumns(masked_dimensions)
        .groupBy("investor_id", "rolled_up", *CUBE_DIMENSIONS)
        .agg(*totals)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*totals, count("investor_id").alias("investors"))
    )


def approx_investor_reach(transactions: DataFrame) -> DataFrame:
    """Estimate distinct investors by fund and year. A null dimension marks a total row.

    Totals merge the per-cell HyperLogLog sketches, so the transactions are scanned only once.
    """
    fund_col = "amfi_code"
    year_col = "transaction_year"
    cells = (
        drop_null_rows(transactions, "investor_id", TRANSACTION_DATE_COL)
        .groupBy(fund_col, year(TRANSACTION_DATE_COL).alias(year_col))
        .agg(count("*").alias("n"), distinct_sketch(col("investor_id")).alias("seen"))
    )
    measures = [
        coalesce(F.sum("n"), lit(0)).alias("num_transactions"),
        hll_sketch_estimate(hll_union_agg("seen")).alias("approx_investors"),
    ]
    subtotals = cells.groupingSets(
        [[fund_col, year_col], [fund_col], [year_col]], fund_col, year_col
    ).agg(*measures)
    return subtotals.unionByName(cells.agg(*measures), allowMissingColumns=True)


def house_aum_growth(aum: DataFrame) -> DataFrame:
    """Compute each fund house's AUM growth since its last report, and its share and rank by date."""
    aum_crore = col("aum_crore")
    reports = drop_null_rows(aum.filter(aum_crore > 0), "date", "fund_house")
    house_window = date_window("fund_house")
    growth = materialize(
        reports.select(
            "fund_house",
            col("date").alias("aum_date"),
            aum_crore,
            lag("date").over(house_window).alias("previous_date"),
            pct_change(aum_crore, lag(aum_crore).over(house_window)).alias(
                "growth_pct"
            ),
        )
    )
    market_totals = growth.groupBy("aum_date").agg(
        F.sum(aum_crore).alias("market_crore")
    )
    ranked = lookup(
        with_rank_counts(growth, ["aum_date"], "aum_crore"), market_totals, ["aum_date"]
    )
    return ranked.select(
        *growth.columns,
        (100 * aum_crore / col("market_crore")).alias("share_pct"),
        (n_above() + 1).cast("int").alias("size_rank"),
    )


def _count_and_amount_aggs() -> list[Column]:
    return [
        count("*").alias("num_transactions"),
        F.sum("amount_inr").alias("total_amount_inr"),
    ]
