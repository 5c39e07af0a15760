"""Recommend the funds each investor is most likely to buy next.

Co-purchase data shows that investors favour one fund house, so the model gives each investor a
latent preferred house. With probability ``loyalty`` they pick their next fund from that house, and
otherwise from the whole market, in both cases in proportion to fund popularity. Loyalty is
estimated from how often an investor's funds share a house, and the preferred house is inferred from
the funds each investor owns.

A fund's score is therefore its popularity times a factor that depends only on the investor and the
house. An investor's best new funds are guaranteed to be near the top of a few popularity-ranked
candidate lists (keyed by the ``shelf`` column), which avoids cross joining investors with funds.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from navloom.analytics.investors import TRANSACTION_DATE_COL
from navloom.conventions import PURCHASE_TYPES
from navloom.operators.frames import drop_null_rows
from navloom.operators.joins import lookup
from navloom.operators.ranking import top_k_per_group, with_rank_counts
from navloom.scratch import materialize

# Key of the market-wide candidate list. It cannot collide, as cleaned house names are never empty.
MARKET_KEY = ""

# Smoothing prior for the loyalty estimate: a pseudo-count of investors with no house preference.
PRIOR_INVESTORS = 2

# Maximum number of candidate slots one row explodes into, however many funds an investor owns.
SLOTS_PER_BLOCK = 1024


def next_fund_recommendations(
    transactions: DataFrame, funds: DataFrame, before: date, k: int = 5
) -> DataFrame:
    """Return the top ``k`` new funds for each investor with purchases before the given date.

    ``score`` is the modelled probability that a purchase by the investor goes to the fund.
    """
    owned = materialize(_owned_funds(transactions, funds, before))
    popularity = materialize(
        owned.groupBy("amfi_code", "house").agg(count("*").alias("buyers"))
    )
    popularity = popularity.withColumn(
        "popularity", col("buyers") / popularity.select(F.sum("buyers")).scalar()
    )
    house_shares = popularity.groupBy("house").agg(
        F.sum("popularity").alias("house_share")
    )
    house_counts = owned.groupBy("investor_id", "house").agg(
        count("*").alias("n_owned")
    )
    candidate_lists = _investor_candidate_lists(
        lookup(house_counts, house_shares, ["house"]),
        _estimate_loyalty(house_counts, house_shares),
    )
    candidates = lookup(
        _candidate_slots(candidate_lists, k),
        _rank_funds_by_popularity(popularity),
        ["shelf", "slot"],
    ).select(
        "investor_id", "amfi_code", (col("factor") * col("popularity")).alias("score")
    )
    unowned = (
        candidates.unionByName(owned.drop("house"), allowMissingColumns=True)
        .groupBy("investor_id", "amfi_code")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("is_owned"),
        )
        .filter(~col("is_owned"))
    )
    top_k = top_k_per_group(
        unowned, ["investor_id"], k, [desc("score"), asc("amfi_code")]
    )
    return top_k.select("investor_id", "place", "amfi_code", "score")


def _owned_funds(transactions: DataFrame, funds: DataFrame, before: date) -> DataFrame:
    """Return each investor's purchased funds with their house, which defaults to the fund code."""
    purchases = transactions.filter(
        col("transaction_type").isin(*PURCHASE_TYPES)
        & (col(TRANSACTION_DATE_COL) < before)
    )
    owned = (
        drop_null_rows(purchases, "investor_id")
        .select("investor_id", "amfi_code")
        .distinct()
    )
    fund_houses = funds.select(
        "amfi_code", coalesce("fund_house", "amfi_code").alias("house")
    )
    return lookup(owned, fund_houses, ["amfi_code"])


def _estimate_loyalty(house_counts: DataFrame, house_shares: DataFrame) -> float:
    """Estimate loyalty by moment matching on how often two of an investor's funds share a house.

    Two funds share a house if both were picked from the preferred house, or else by chance. Pairs
    are counted without being enumerated, and investors are weighted equally. The prior keeps the
    estimate below 1.
    """
    n_owned = col("n_owned").cast("double")
    same_house_rate = try_divide(
        F.sum(n_owned * (n_owned - 1)), F.sum(n_owned) * (F.sum(n_owned) - 1)
    )
    investors = house_counts.groupBy("investor_id").agg(
        same_house_rate.alias("same_house")
    )
    chance_rate = house_shares.select(F.sum(col("house_share") ** 2)).scalar()
    excess = try_divide(col("same_house") - chance_rate, 1 - chance_rate)
    smoothed = F.sum("excess") / (count("excess") + PRIOR_INVESTORS)
    (loyalty_squared,) = investors.select(excess.alias("excess")).agg(smoothed).first()
    return math.floor(1000 * math.sqrt(max(loyalty_squared or 0.0, 0.0))) / 1000


def _investor_candidate_lists(house_counts: DataFrame, loyalty: float) -> DataFrame:
    """Return each investor's candidate lists, with the score ``factor`` and ``n_owned`` of each."""
    share = col("house_share")
    log_likelihood_ratio = col("n_owned") * log1p(loyalty / ((1 - loyalty) * share))
    with_evidence = house_counts.withColumn("evidence", log_likelihood_ratio)
    max_evidence = with_evidence.groupBy("investor_id").agg(
        F.max("evidence").alias("strongest")
    )
    # Subtract each investor's maximum before exponentiating to avoid overflow.
    lift = exp(col("evidence") - col("strongest"))
    with_lift = lookup(with_evidence, max_evidence, ["investor_id"]).withColumn(
        "lift", lift
    )
    baseline_lift = exp(-F.max("strongest"))
    other_houses_share = greatest(1 - F.sum(share), lit(0.0))
    market_lists = with_lift.groupBy("investor_id").agg(
        lit(MARKET_KEY).alias("house"),
        F.sum("n_owned").alias("n_owned"),
        baseline_lift.alias("lift"),
        (F.sum(share * col("lift")) + other_houses_share * baseline_lift).alias("norm"),
    )
    norms = market_lists.select("investor_id", "norm")
    house_lists = lookup(with_lift, norms, ["investor_id"]).select(
        *market_lists.columns
    )
    # Round so that floating-point summation order cannot break ties between funds.
    factor = F.round(1 - loyalty + loyalty * col("lift") / col("norm"), 6)
    return house_lists.unionByName(market_lists).select(
        "investor_id", col("house").alias("shelf"), "n_owned", factor.alias("factor")
    )


def _candidate_slots(candidate_lists: DataFrame, k: int) -> DataFrame:
    """Explode each list into its top ``n_owned + k`` slots, enough to cover ``k`` new funds."""
    last_slot = col("n_owned") + k - 1
    block_start = col("first")
    block_starts = sequence(lit(0), last_slot, lit(SLOTS_PER_BLOCK))
    blocks = candidate_lists.withColumn("first", explode(block_starts))
    slot = explode(
        sequence(block_start, least(block_start + SLOTS_PER_BLOCK - 1, last_slot))
    )
    return blocks.repartition("investor_id", "shelf", "first").withColumn("slot", slot)


def _rank_funds_by_popularity(popularity: DataFrame) -> DataFrame:
    """Return each fund's zero-based popularity rank (``slot``) in its house and in the market."""
    tie_break = pmod(xxhash64("amfi_code"), lit(2**32)) / 2**32
    list_entries = popularity.select(
        "amfi_code",
        "popularity",
        explode(array("house", lit(MARKET_KEY))).alias("shelf"),
        (-col("buyers") - tie_break).alias("obscurity"),
    )
    ranked = with_rank_counts(list_entries, ["shelf"], "obscurity").withColumnRenamed(
        "n_below", "slot"
    )
    return materialize(ranked.select("shelf", "slot", "amfi_code", "popularity"))
