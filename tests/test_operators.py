"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from navloom.errors import ValidationError
from navloom.operators import (
    dedup,
    joins,
    pairs,
    ranking,
)
from navloom.operators.frames import pivot
from navloom.operators.graph import connected_components
from navloom.operators.links import overlap_links
from tests.building import make_df, january, weekdays
from tests.comparing import assert_rows_equal, collect_rows

RNG = np.random.default_rng(5)
SAMPLES = {
    "wide": list(RNG.standard_cauchy(700) * 1e3),
    "narrow": list(1e6 + RNG.random(500) * 1e-3),
    "tied": [0.0] * 300 + [-0.0] * 50 + list(RNG.integers(-3, 4, 200) / 10),
    "extreme": [-1e150, -5e-324, 5e-324, 1.0, 1e150],
    "constant": [0.1] * 40,
    "single": [7.0],
}


def nan_to_none(value):
    return None if pd.isna(value) else float(value)


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (name, value) for name, values in SAMPLES.items() for value in [*values, None]
    ]
    rows += [("nothing", None), (None, 1.0)]
    return make_df(spark, "name string, x double", rows).repartition(5)


def test_deduplication_keeps_entire_first_row_per_key(spark):
    rows = [
        ("a", 9, "late", 2.0),
        ("a", 1, None, 1.0),
        (None, 5, "x", 3.0),
        (None, 6, "y", 4.0),
    ]
    df = make_df(spark, "k string, line bigint, s string, v double", rows)
    assert_rows_equal(dedup.first_per_key(df, ["k"], "line"), rows[1:3])
    flagged = dedup.flag_duplicates(df, ["k"], "line")
    assert_rows_equal(flagged.where("is_repeat").select("line"), [(6,), (9,)])


def test_require_unique_reports_duplicate_key(spark):
    dedup.require_unique(make_df(spark, "k string", [("a",), ("b",)]), "k", "letters")
    with pytest.raises(ValidationError, match="letters: k 'b' occurs 2 times"):
        dedup.require_unique(
            make_df(spark, "k string", [("a",), ("b",), ("b",)]), "k", "letters"
        )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_unseen_rows_compares_all_columns(spark, max_broadcast):
    schema = "day date, a string, b string"
    seen = [(january(1), "x", None), (None, "x", "y"), (january(9), "x", "y")]
    new = [(january(1), None, "x"), (None, "x", None), (january(2), "x", "y")]
    incoming = make_df(spark, schema, seen[:2] + new)
    existing = make_df(spark, schema, seen)
    assert_rows_equal(dedup.unseen_rows(incoming, existing, "day", max_broadcast), new)


def test_latest_snapshot_per_key_and_overall(spark):
    rows = [
        ("a", january(2)),
        ("a", january(2)),
        ("b", january(1)),
        ("a", january(1)),
        ("c", None),
    ]
    df = make_df(spark, "k string, day date", rows)
    assert_rows_equal(joins.latest_snapshot(df, "day", ["k"]), rows[:3])
    assert_rows_equal(joins.latest_snapshot(df, "day"), rows[:2])


def test_pivot_averages_duplicates_or_raises_in_strict_mode(spark):
    rows = [(1, "a", 1.0), (1, "a", 2.0), (2, "b", 5.0), (3, "other", 9.0)]
    args = (make_df(spark, "day int, name string, x double", rows), "day", "name", "x")
    assert_rows_equal(
        pivot(*args, ["a", "b"]), [(1, 1.5, None), (2, None, 5.0), (3, None, None)]
    )
    assert_rows_equal(
        pivot(*args, ["b"], strict=True), [(1, None), (2, 5.0), (3, None)]
    )
    with pytest.raises(SparkRuntimeException, match="a has more than one x for a day"):
        pivot(*args, ["a"], strict=True).collect()


@pytest.mark.parametrize("ascending", [True, False])
def test_percentile_rank_matches_pandas(samples, ascending):
    ranked = ranking.with_rank_counts(samples, ["name"], "x")
    pdf = samples.toPandas()
    pdf["rank"] = pdf.groupby("name")["x"].rank(pct=True, ascending=ascending)
    assert_rows_equal(
        ranked.select("name", ranking.percentile_rank(ascending), "x"),
        [
            (name, nan_to_none(rank), nan_to_none(x))
            for name, x, rank in pdf.itertuples(index=False)
        ],
    )


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark):
    nodes = [f"{i:04d}" for i in range(700)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(300)]
    edges += [(nodes[400], node) for node in nodes[400:650]] * 2
    components_df = connected_components(
        make_df(spark, "node string", [(node,) for node in nodes]),
        "node",
        make_df(spark, "a string, b string", edges),
    )
    result = components_df.toPandas().groupby("component")["node"].apply(frozenset)
    assert set(result) == reference_components(nodes, edges)


@pytest.mark.parametrize("block_size", [3, 100])
def test_series_correlations_match_pandas_for_any_block_size(spark, block_size):
    days = weekdays(60)
    series = {
        f"m{i}": pd.Series(RNG.normal(size=60), days)[3 * i : 35 + 3 * i]
        for i in range(12)
    }
    series["flat"] = pd.Series(0.1, days)
    series["flat later"] = pd.Series([*RNG.normal(50, 1, 35), *[0.1] * 25], days)
    series["calm later"] = pd.Series(
        [*RNG.normal(1e5, 1, 35), *RNG.normal(0, 1e-4, 25)], days
    )
    group = {name: "other" if name in ("m1", "m2") else "main" for name in series}
    expected = []
    for a, b in combinations(sorted(series), 2):
        joined = pd.concat([series[a], series[b]], axis=1, join="inner")
        if group[a] == group[b] and len(joined) >= 10:
            correlation = (
                float(joined[0].corr(joined[1])) if joined.nunique().min() > 1 else None
            )
            expected.append((a, b, group[a], len(joined), correlation))

    points = [
        (name, day, value) for name in series for day, value in series[name].items()
    ]
    result = pairs.series_correlations(
        make_df(spark, "member string, date date, value double", points),
        make_df(spark, "member string, group string", group.items()),
        min_days=10,
        block_size=block_size,
    )
    assert_rows_equal(result, expected)


class TestOverlaps:
    rng = random.Random(3)
    baskets = {}
    for number in range(60):
        items = {0, *rng.sample(range(40), rng.randint(1, 9))}
        baskets[f"m{number}"] = dict(
            zip(map(str, items), rng.choices([2.0, 5.0, 9.0, 16.0], k=10))
        )
    baskets |= dict.fromkeys(["heavy 1", "heavy 2", "heavy 3"], {"7": 12.0, "x": 13.0})
    baskets |= dict.fromkeys(["light 1", "light 2"], {"y": 24.0})

    @pytest.fixture
    def weights(self, spark):
        baskets = self.baskets.items()
        rows = [
            (name, "all", *holding)
            for name, basket in baskets
            for holding in basket.items()
        ]
        rows.append(("stranger", "elsewhere", "x", 99.0))
        return make_df(
            spark, "member string, group string, item string, weight double", rows
        )

    def overlaps(self):
        for (a, left), (b, right) in combinations(sorted(self.baskets.items()), 2):
            if common := left.keys() & right.keys():
                yield a, b, "all", len(common), sum(
                    min(left[item], right[item]) for item in common
                )

    @pytest.mark.parametrize("block_size", [7, 100])
    def test_weighted_overlaps_returns_each_overlapping_pair_once(
        self, weights, block_size
    ):
        assert_rows_equal(pairs.weighted_overlaps(weights, block_size), self.overlaps())

    @pytest.mark.parametrize("threshold", [18, 25])
    def test_overlap_links_preserve_connected_components(self, weights, threshold):
        all_edges = [
            (a, b) for a, b, _, _, overlap in self.overlaps() if overlap >= threshold
        ]
        links = collect_rows(overlap_links(weights, threshold, places=6))
        assert set(links) < set(all_edges)
        members = self.baskets.keys()
        assert reference_components(members, links) == reference_components(
            members, all_edges
        )

    @pytest.mark.parametrize("block_size", [2, 7, 100])
    def test_spanning_overlaps_preserve_connected_components(self, weights, block_size):
        all_edges = [(a, b) for a, b, _, _, overlap in self.overlaps() if overlap >= 25]
        exact_weights = weights.withColumn("most", col("weight"))
        links = collect_rows(pairs.spanning_overlaps(exact_weights, 25, block_size))
        assert set(links) <= set(all_edges)
        members = self.baskets.keys()
        assert reference_components(members, links) == reference_components(
            members, all_edges
        )

    def test_large_group_components_match_dense_matrix_reference(self, spark):
        rng = np.random.default_rng(6)
        matrix = np.zeros((2500, 120))
        for row in matrix:
            row[rng.choice(120, 12, replace=False)] = rng.integers(1, 16, 12)
        names = [f"{i:04d}" for i in range(len(matrix))]
        rows = [
            (names[m], "all", str(i), float(matrix[m, i]))
            for m, i in np.argwhere(matrix)
        ]
        weights = make_df(
            spark, "member string, group string, item string, weight double", rows
        )
        all_edges = [
            (names[j], names[i])
            for i, row in enumerate(matrix)
            for j in np.flatnonzero(np.minimum(matrix[:i], row).sum(axis=1) >= 45)
        ]
        links = collect_rows(overlap_links(weights, threshold=45, places=6))
        assert links and set(links) <= set(all_edges)
        assert reference_components(names, links) == reference_components(
            names, all_edges
        )

    def test_two_clusters_with_near_threshold_overlap_connect_with_few_links(
        self, spark
    ):
        rng = random.Random(9)
        shared = {
            f"{cluster}{n:03d}": rng.uniform(4.5, 5.5)
            for cluster in "ab"
            for n in range(400)
        }
        shared |= {"a000": 4.5, "b000": 4.5}
        rows = [(name, "all", "shared", weight) for name, weight in shared.items()]
        rows += [(name, "all", name[0], 900.0) for name in shared]
        weights = make_df(
            spark, "member string, group string, item string, weight double", rows
        )
        links = collect_rows(overlap_links(weights, threshold=5, places=6))
        assert len(reference_components(shared, links)) == 1
        assert len(links) < 2 * len(shared)

    def test_near_duplicate_clusters_use_few_links_and_keep_bridge_edges(self, spark):
        rng = random.Random(4)
        baskets = {
            f"{cluster}{i:03d}": {
                f"{cluster} {item}": rng.uniform(8.9, 9.1) for item in range(6)
            }
            for cluster in "abc"
            for i in range(150)
        }
        # One edge connects clusters a and b. No single b-c pair reaches the overlap threshold.
        for member in ("a077", "b140"):
            baskets[member]["bridge"] = 3.0
        for i in range(1, 4):
            baskets[f"b{i:03d}"][f"part {i}"] = baskets["c050"][f"part {i}"] = 1.0
        rows = [
            (name, "all", *holding)
            for name in baskets
            for holding in baskets[name].items()
        ]
        weights = make_df(
            spark, "member string, group string, item string, weight double", rows
        )
        links = collect_rows(overlap_links(weights, threshold=3, places=6))
        assert sorted(map(len, reference_components(baskets, links))) == [150, 300]
        assert len(links) < 2 * len(baskets)
