"""Test model accuracy on held-out data and model behavior on degenerate input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from navloom.conventions import PURCHASE_TYPES
from navloom.models.lapse import sip_lapse_model
from navloom.models.next_fund import next_fund_recommendations
from navloom.models.segments import FEATURES, investor_segments
from navloom.plans.inputs import cleaned
from navloom.plans.investors import LAPSE_CUTOFF, PURCHASES_BEFORE
from navloom.scratch import materialize
from navloom.sources.datasets import FUNDS, Tables
from tests.building import make_df, transactions
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Tables(lambda dataset: materialize(cleaned(spark, sample_dir)[dataset]))


def dated_rows(tables, *transaction_types):
    df = tables.transactions.where(col("transaction_type").isin(*transaction_types))
    return collect_rows(
        df.select("investor_id", "transaction_date", "amfi_code").dropna()
    )


class TestLapse:
    def test_auc_and_calibration_on_holdout(self, sample):
        predictions = sip_lapse_model(sample.transactions, LAPSE_CUTOFF).toPandas()
        risk = predictions.lapse_probability.to_numpy()
        lapsed = predictions.lapsed.to_numpy()
        assert (risk[lapsed][:, None] > risk[~lapsed]).mean() > 0.65
        assert risk.mean() == pytest.approx(lapsed.mean(), abs=0.04)

    def test_no_data_leakage_from_rows_after_cutoff(self, sample):
        history_df = sample.transactions.where(col("transaction_date") <= LAPSE_CUTOFF)
        assert_rows_equal(
            sip_lapse_model(sample.transactions, LAPSE_CUTOFF).drop("lapsed"),
            sip_lapse_model(history_df, LAPSE_CUTOFF).drop("lapsed"),
        )

    def test_probability_defaults_to_half_without_history(self, spark):
        new_investor_df = transactions(spark, [("A", LAPSE_CUTOFF, "F", "SIP", 1.0)])
        assert_rows_equal(
            sip_lapse_model(new_investor_df, LAPSE_CUTOFF), [("A", 0.5, True)]
        )


class TestNextFund:
    @staticmethod
    def purchases(tables):
        history = defaultdict(set)
        holdout = defaultdict(set)
        for investor, day, fund in dated_rows(tables, *PURCHASE_TYPES):
            (history if day < PURCHASES_BEFORE else holdout)[investor].add(fund)
        return (
            history,
            holdout,
            Counter(fund for owned in history.values() for fund in owned),
        )

    @staticmethod
    def suggestions(tables, k=5):
        recommendations = defaultdict(list)
        df = next_fund_recommendations(
            tables.transactions, tables.funds, PURCHASES_BEFORE, k
        )
        for investor, rank, fund, score in sorted(collect_rows(df)):
            recommendations[investor].append((fund, score))
            assert rank == len(recommendations[investor])
        return recommendations

    def test_hit_rate_beats_popularity_baseline(self, sample):
        history, holdout, buyer_counts = self.purchases(sample)
        recommendations = self.suggestions(sample)
        hits = baseline_hits = 0
        for investor, owned in history.items():
            popular = [
                fund for fund, _ in buyer_counts.most_common() if fund not in owned
            ][:5]
            baseline_hits += bool(holdout[investor].intersection(popular))
            hits += bool(
                holdout[investor].intersection(dict(recommendations[investor]))
            )
        assert hits > 1.2 * baseline_hits > 0

    def test_recommends_funds_without_co_purchases(self, spark):
        txn_df = transactions(
            spark, [(code, date(2024, 1, 1), code, "SIP", 1.0) for code in "AB"]
        )
        funds = make_df(spark, FUNDS.columns, [("A",), ("B",)])
        recommendations = next_fund_recommendations(txn_df, funds, PURCHASES_BEFORE)
        assert_rows_equal(recommendations, [("A", 1, "B", 0.5), ("B", 1, "A", 0.5)])

    def test_distinguishes_fund_houses_for_investor_with_thousands_of_funds(
        self, spark
    ):
        codes = {house: [f"{house}{i}" for i in range(3000)] for house in "AB"}
        funds = make_df(
            spark, FUNDS.columns, [(code, code[0]) for code in codes["A"] + codes["B"]]
        )
        owned = [("pool", code) for code in codes["A"][:2000] + codes["B"][:2900]]
        # Every other investor buys two funds from one fund house; house A's are more popular.
        for house, n_buyers in (("A", 30), ("B", 20)):
            owned += [
                (f"{house} {n}", code)
                for n in range(n_buyers)
                for code in codes[house][-2:]
            ]
        day = date(2024, 1, 1)
        txn_df = transactions(
            spark, [(investor, day, code, "SIP", 1.0) for investor, code in owned]
        )
        recommendations = next_fund_recommendations(txn_df, funds, PURCHASES_BEFORE)
        ranked = recommendations.where("investor_id = 'pool'").orderBy("place")
        assert [row.amfi_code for row in ranked.collect()] == codes["B"][-2:] + codes[
            "A"
        ][-2:]


class TestSegments:
    def test_clusters_converge_with_low_inertia(self, sample):
        investors = investor_segments(sample.transactions).toPandas()
        log_features = np.log1p(investors[list(FEATURES)])
        points = (log_features - log_features.mean()) / log_features.std()
        centroids = points.groupby(investors.segment).mean()
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert (sq_distances.argmin(axis=1) == investors.segment).mean() > 0.98
        assigned_sq_distances = sq_distances[np.arange(len(points)), investors.segment]
        assert assigned_sq_distances.sum() < 0.35 * (points.to_numpy() ** 2).sum()

    @pytest.mark.parametrize("n_points", [0, 1, 2, 5])
    def test_each_distinct_point_gets_own_segment_despite_duplicates(
        self, spark, n_points
    ):
        amounts = [1.0, 1e9, 1.001, 1.1, 1e5][:n_points]
        amounts += amounts[:2] * 300
        rows = [(str(i), None, "F", "SIP", amount) for i, amount in enumerate(amounts)]
        result = (
            investor_segments(transactions(spark, rows))
            .select("sip_inr", "segment")
            .distinct()
        )
        assert sorted(segment for _, segment in collect_rows(result)) == list(
            range(n_points)
        )
