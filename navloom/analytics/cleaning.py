"""Cleaning rules for each raw dataset.

Deduplication keeps the first row per key in source order and runs before value validation, so a
later valid duplicate does not replace an invalid first row. ``funds`` may be the raw or the cleaned
fund list; only its codes are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, regexp_replace, upper, when

from navloom.conventions import FLOW_TYPES, SIP
from navloom.functions.dates import is_weekday, latest_weekday
from navloom.functions.numbers import is_positive
from navloom.functions.parsing import parse_as
from navloom.functions.text import null_if_empty, strip, title_case
from navloom.operators.dedup import deduplicate_rows, first_per_key
from navloom.operators.frames import nullify_missing, drop_null_rows
from navloom.operators.grouping import repartition_for_grouping
from navloom.operators.joins import hash_lookup, lookup
from navloom.operators.series import forward_fill_daily
from navloom.sources import datasets
from navloom.sources.datasets import LINE_NO, Dataset, Tables

FUND_KEY = ["amfi_code"]
PRICE_KEY = ["amfi_code", "date"]
AUM_KEY = ["fund_house", "date"]
CLOSE_KEY = ["index_name", "date"]

# Transactions that match on these columns are duplicate candidates, then compared on all others.
TRANSACTION_DEDUP_COLUMNS = [
    "investor_id",
    "transaction_date",
    "amfi_code",
    "amount_inr",
]


def clean_tables(raw: Tables) -> Tables:
    """Return cleaned versions of all ten datasets."""
    cleaners = {
        datasets.FUNDS: clean_funds,
        datasets.NAV: lambda df: clean_nav(df, raw.funds),
        datasets.TRANSACTIONS: lambda df: clean_transactions(df, raw.funds),
        datasets.PERFORMANCE: lambda df: clean_performance(df, raw.funds),
        datasets.HOLDINGS: lambda df: clean_holdings(df, raw.funds),
        datasets.AUM: clean_aum,
        datasets.BENCHMARKS: clean_benchmarks,
        datasets.SIP_INDUSTRY: nullify_missing,
        datasets.CATEGORY_FLOWS: clean_category_flows,
        datasets.FOLIOS: nullify_missing,
    }
    return Tables(lambda dataset: cleaners[dataset](raw[dataset]))


def distinct_fund_codes(funds: DataFrame) -> DataFrame:
    """Return the distinct non-empty fund codes. A raw fund list can contain duplicates."""
    return funds.filter(col("amfi_code") != "").select("amfi_code").distinct()


def filter_known_funds(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Keep the fact rows whose fund code is in the fund list."""
    return lookup(facts, distinct_fund_codes(funds), FUND_KEY, "left_semi")


def clean_funds(raw: DataFrame) -> DataFrame:
    """Build the fund dimension: first row per code, with trimmed names and a parsed launch date."""
    deduped = first_per_key(raw.filter(col("amfi_code") != ""), FUND_KEY, LINE_NO).drop(
        LINE_NO
    )
    trimmed_names = {name: strip(col(name)) for name in ("fund_house", "scheme_name")}
    return nullify_missing(
        deduped.withColumns(trimmed_names | _parse_text_columns(datasets.FUNDS))
    )


def first_prices(raw: DataFrame, funds: DataFrame) -> DataFrame:
    """Keep the first price in source order for each known fund and date, valid or not."""
    # Duplicates are rare, so map-side aggregation would hold a whole file split in memory.
    repartitioned = repartition_for_grouping(
        drop_null_rows(raw, "date"), raw.count(), *PRICE_KEY
    )
    deduped = first_per_key(repartitioned, PRICE_KEY, LINE_NO)
    # One row per fund and day rules out skew, and downstream windows reuse the join's partitioning.
    return deduped.join(distinct_fund_codes(funds), FUND_KEY, "left_semi")


def select_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep the positive deduplicated prices. Weekend rows keep their date but get a null NAV."""
    valid = prices.filter(is_positive(col("nav")))
    return valid.select(
        "amfi_code", "date", when(is_weekday("date"), col("nav")).alias("nav")
    )


def forward_fill_weekdays(
    valid_prices: DataFrame, key: str | list[str] = "amfi_code"
) -> DataFrame:
    """Return each fund's NAV and daily return for every weekday from its first to last valid date.

    Missing days are forward-filled; ``as_of`` is the date of the price used. A series whose first
    valid date is on a weekend can start with nulls. ``key`` sets the columns identifying a series.
    """
    filled = forward_fill_daily(valid_prices, key, "nav").filter(is_weekday("date"))
    return filled.withColumnRenamed("change_pct", "daily_return_pct")


def get_series_last_prices(prices: DataFrame) -> DataFrame:
    """Return the ``last_date`` and ``last_nav`` of each fund's weekday series.

    ``prices`` may be that series or, to skip the forward fill, :func:`select_valid_prices` output.
    """
    nav = col("nav")
    last_date = latest_weekday(F.max("date"))
    last_prices = prices.groupBy("amfi_code").agg(
        when(last_date >= F.min("date"), last_date).alias("last_date"),
        max_by(nav, when(nav.isNotNull(), col("date"))).alias("last_nav"),
    )
    return drop_null_rows(last_prices, "last_date")


def clean_nav(raw: DataFrame, funds: DataFrame) -> DataFrame:
    """Build a gap-free weekday NAV series for each known fund, with daily returns in percent."""
    return forward_fill_weekdays(select_valid_prices(first_prices(raw, funds))).drop(
        "as_of"
    )


def normalise_transactions(raw: DataFrame) -> DataFrame:
    """Normalise the case and whitespace of transaction types. Unknown types are kept."""
    raw_type = col("transaction_type")
    normalised_type = regexp_replace(title_case(strip(raw_type)), r"\ASip\z", SIP)
    # Fast path: nearly all values are already canonical and skip the regex.
    transaction_type = when(raw_type.isin(*FLOW_TYPES), raw_type).otherwise(
        normalised_type
    )
    return nullify_missing(raw.withColumn("transaction_type", transaction_type))


def has_valid_amount() -> Column:
    """Return a predicate that matches transactions with a positive amount."""
    return is_positive(col("amount_inr"))


def clean_transactions(raw: DataFrame, funds: DataFrame) -> DataFrame:
    """Keep positive transactions in known funds, deduplicated on all columns as there is no id."""
    valid = normalise_transactions(raw.filter(has_valid_amount()))
    # Spark pushes the semi join below the shuffle when the fund list is small enough.
    return _filter_known_fund_transactions(
        deduplicate_rows(valid, TRANSACTION_DEDUP_COLUMNS), funds
    )


def clean_transactions_dedup_sips(raw: DataFrame, funds: DataFrame) -> DataFrame:
    """Like :func:`clean_transactions`, but deduplicate only the SIP instalments.

    This avoids shuffling full non-SIP rows when an analysis needs only their min or max date.
    """
    valid = normalise_transactions(raw.filter(has_valid_amount()))
    is_sip = col("transaction_type").eqNullSafe(SIP)
    instalments = deduplicate_rows(valid.filter(is_sip), TRANSACTION_DEDUP_COLUMNS)
    return _filter_known_fund_transactions(
        instalments.union(valid.filter(~is_sip)), funds
    )


def clean_performance(raw: DataFrame, funds: DataFrame) -> DataFrame:
    """Parse known funds' vendor metrics as numbers. Duplicates and implausible values are kept."""
    filtered = nullify_missing(filter_known_funds(raw, funds))
    return filtered.withColumns(_parse_text_columns(datasets.PERFORMANCE))


def clean_holdings(raw: DataFrame, funds: DataFrame) -> DataFrame:
    """Keep known funds' positive holdings, upper-casing symbols. Duplicates and snapshots remain."""
    valid = filter_known_funds(raw.filter(is_positive(col("weight_pct"))), funds)
    return nullify_missing(
        valid.withColumn("stock_symbol", upper(strip(col("stock_symbol"))))
    )


def normalise_aum(raw: DataFrame) -> DataFrame:
    """Trim fund house names so that surrounding whitespace does not create distinct keys."""
    return nullify_missing(raw.withColumn("fund_house", strip(col("fund_house"))))


def clean_aum(raw: DataFrame) -> DataFrame:
    """Keep the first assets under management (AUM) record for each fund house and date."""
    return first_per_key(normalise_aum(raw), AUM_KEY, LINE_NO).drop(LINE_NO)


def normalise_benchmarks(raw: DataFrame) -> DataFrame:
    """Replace empty index names with null."""
    return raw.withColumn("index_name", null_if_empty(col("index_name")))


def clean_benchmarks(raw: DataFrame) -> DataFrame:
    """Keep the first close for each index and date, if it is positive. Gaps are not filled."""
    deduped = first_per_key(normalise_benchmarks(raw), CLOSE_KEY, LINE_NO).drop(LINE_NO)
    return deduped.filter(is_positive(col("close_value")))


def clean_category_flows(raw: DataFrame) -> DataFrame:
    """Trim the category names in the industry's monthly net inflows. Duplicates are kept."""
    return nullify_missing(raw.withColumn("category", strip(col("category"))))


def _filter_known_fund_transactions(
    transactions: DataFrame, funds: DataFrame
) -> DataFrame:
    """Like :func:`filter_known_funds`, but hash-join for funds too large to sort in one task."""
    return hash_lookup(transactions, distinct_fund_codes(funds), FUND_KEY, "left_semi")


def _parse_text_columns(dataset: Dataset) -> dict[str, Column]:
    return {
        name: parse_as(col(name), dataset.columns[name]) for name in dataset.raw_text
    }
