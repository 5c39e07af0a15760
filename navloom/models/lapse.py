"""Predict which active SIP investors will lapse within six months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from navloom.analytics.investors import TRANSACTION_DATE_COL, is_sip
from navloom.analytics.quality import EXPECTED_VALUES
from navloom.conventions import AT_RISK_GAP_DAYS, REDEMPTION
from navloom.operators.frames import drop_null_rows
from navloom.scratch import materialize

HORIZON_DAYS = 184
TRAINING_SNAPSHOTS = 3
REGULARISATION = 0.005
PROFILE_FIELDS = ("payment_mode", "kyc_status", "age_group", "city_tier")


def sip_lapse_model(
    transactions: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    gap_days: int = AT_RISK_GAP_DAYS,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Predict the probability that each investor active at ``cutoff`` is inactive at the horizon.

    An investor is active if they paid an instalment within ``gap_days``. A logistic regression is
    trained on ``training_snapshots`` earlier snapshots, spaced one horizon apart, whose labels were
    known by the cutoff. Transactions after the cutoff are used only for ``lapsed``, the ground
    truth for evaluation.
    """
    dates = [
        cutoff - timedelta(horizon_days * i) for i in range(training_snapshots + 1)
    ]
    snapshots = materialize(
        _build_snapshots(transactions, dates, horizon_days, gap_days)
    )
    examples = snapshots.withColumn("features", array_to_vector(col("features")))
    as_of = col("as_of")
    scored = _predict(examples.filter(as_of < cutoff), examples.filter(as_of == cutoff))
    return scored.select("investor_id", "lapse_probability", "lapsed")


def _predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    n_examples, n_lapsed = train_df.agg(count("*"), count_if("lapsed")).first()
    if n_lapsed in (0, n_examples):
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            "lapse_probability", lit((n_lapsed + 1) / (n_examples + 2))
        )
    labelled = train_df.withColumn("label", col("lapsed").cast("double"))
    scored = (
        LogisticRegression(regParam=REGULARISATION).fit(labelled).transform(scoring_df)
    )
    return scored.withColumn(
        "lapse_probability", vector_to_array(col("probability"))[1]
    )


def _build_snapshots(
    transactions: DataFrame, dates: Sequence[date], horizon_days: int, gap_days: int
) -> DataFrame:
    """Build the features and label for each investor active on each snapshot date."""
    age_days = col("age_days")
    is_recent_sip = is_sip() & age_days.between(0, gap_days)
    is_horizon_sip = is_sip() & (age_days + horizon_days).between(0, gap_days)
    features = [
        coalesce(feature.cast("double"), lit(0.0))
        for feature in _feature_aggregates(is_recent_sip)
    ]
    # Partial aggregates are much wider than a transaction, so shuffle by investor first.
    # The rebalance hint still lets Spark split the skewed partition of a pooled account.
    return (
        drop_null_rows(transactions, "investor_id", TRANSACTION_DATE_COL)
        .hint("rebalance", "investor_id")
        .withColumn("as_of", explode(lit(list(dates))))
        .withColumn("age_days", datediff("as_of", TRANSACTION_DATE_COL))
        .filter(age_days >= -horizon_days)
        .groupBy("investor_id", "as_of")
        .agg(
            count_if(is_recent_sip).alias("n_current"),
            array(*features).alias("features"),
            (count_if(is_horizon_sip) == 0).alias("lapsed"),
        )
        .filter(col("n_current") > 0)
    )


def _feature_aggregates(is_recent_sip: Column) -> list[Column]:
    """Return per-investor feature aggregates, which use no data after the snapshot date."""
    age_days = col("age_days")
    is_past_sip = is_sip() & (age_days >= 0)
    tenure_days = F.max(when(is_past_sip, age_days))
    months_ago = (age_days * 12 / 365).cast("int")
    month_bit = call_function("shiftleft", lit(1), months_ago)
    paid_months_mask = bit_or(when(is_past_sip & (months_ago < 12), month_bit))
    months_due = least(F.max(when(is_past_sip, months_ago)) + 1, lit(12))
    is_past_redemption = (col("transaction_type") == REDEMPTION) & (age_days >= 0)
    profile_features = [
        avg(when(is_recent_sip, (col(field) == value).cast("int")))
        for field in PROFILE_FIELDS
        for value in EXPECTED_VALUES[field][1:]
    ]
    return [
        log1p(tenure_days),
        F.min(when(is_past_sip, age_days)),
        try_divide(bit_count(paid_months_mask), months_due),
        log1p(count_if(is_recent_sip)),
        log1p(avg(when(is_recent_sip, col("amount_inr")))),
        log1p(avg(when(is_past_sip, col("annual_income_lakh")))),
        bool_or(is_past_redemption & (months_ago < 2)),
        bool_or(is_past_redemption & (months_ago < 6)),
        *profile_features,
    ]
