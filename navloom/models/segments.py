"""Segment investors by their investment, redemption and diversification behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count_distinct, lit, log1p

from navloom.analytics.flows import filter_cash_flows, totals_by_type
from navloom.concurrency import map_concurrently
from navloom.functions.aggregates import deviation
from navloom.operators.frames import drop_null_rows
from navloom.operators.grouping import repartition_for_grouping
from navloom.scratch import materialize

FEATURES = ("sip_inr", "lumpsum_inr", "redemption_inr", "n_funds")

# k-means|| initialisation steps. Heavily duplicated data needs more to find k distinct centres.
INIT_STEPS = 2
THOROUGH_INIT_STEPS = 20

N_STARTS = 3
MAX_ITERATIONS = 100
CENTRE_TOLERANCE = 0.01


def investor_segments(
    transactions: DataFrame, k: int = 5, seed: int = 7, n_rows: int | None = None
) -> DataFrame:
    """Return each investor's totals and fund count, and the k-means ``segment`` based on them.

    Features are log-transformed and standardised so that no single one dominates. ``n_rows`` is an
    approximate transaction count used only to size partitions. Passing it avoids a count.
    """
    n_rows = transactions.count() if n_rows is None else n_rows
    cash_flows = drop_null_rows(filter_cash_flows(transactions), "investor_id")
    # The distinct count creates one group per holding, and a file split can contain millions.
    investors = materialize(
        repartition_for_grouping(cash_flows, n_rows, "investor_id", "amfi_code")
        .groupBy("investor_id")
        .agg(*totals_by_type(), count_distinct("amfi_code").alias("n_funds"))
    )
    scaled_features = _standardise_features(investors)
    if not scaled_features:
        return investors.withColumn("segment", lit(0))
    features_df = investors.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    return (
        _fit_best_kmeans(features_df, k, seed).transform(features_df).drop("features")
    )


def _standardise_features(investors: DataFrame) -> list[Column]:
    """Return the log-transformed, standardised features, skipping constant ones."""
    log_cols = [log1p(name) for name in FEATURES]
    stats = investors.agg(
        *(array(avg(col), deviation(col)) for col in log_cols)
    ).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_cols, stats, strict=True)
        if stddev
    ]


def _fit_best_kmeans(features_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model of several runs, as one run can end in a poor local optimum."""

    def fit(seed_offset: int, init_steps: int = INIT_STEPS) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed + seed_offset, initSteps=init_steps, predictionCol="segment"
        )
        return (
            kmeans.setMaxIter(MAX_ITERATIONS).setTol(CENTRE_TOLERANCE).fit(features_df)
        )

    models = map_concurrently(features_df.sparkSession, fit, range(N_STARTS)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model
        if all(best_model.summary.clusterSizes)
        else fit(N_STARTS, THOROUGH_INIT_STEPS)
    )
