"""Test the Bloom filter cascade and URL rules against exact matching. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from navloom.errors import ConfigurationError
from navloom.llm.bloom_cascade import build_cascade
from navloom.llm.queries import URL_RULES
from navloom.llm.url_filter import classify_urls
from tests.building import make_df
from tests.comparing import assert_rows_equal, explain_plan
from tests.llm.corpus import with_clashing_columns


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_clashing_columns(make_df(spark, "page_id bigint, url string", urls))
    rules_df = make_df(spark, "host string, path string, verdict string", rules)
    return classify_urls(pages_df, rules_df, **options)


def test_cascade_membership_is_exact_despite_per_level_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr("string(nullif(id, 5)) AS key", "id")
    members_df = universe_df.filter("id % 25 = 5")
    cascade = build_cascade(members_df.union(members_df), universe_df, error_rate=0.2)
    assert len(cascade.levels) > 4
    matched_df = universe_df.filter(cascade.contains(col("key")))
    assert_rows_equal(
        matched_df.select("id"), [(key,) for key in range(30, 20_000, 25)]
    )
    with pytest.raises(ConfigurationError, match="split the list"):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_host_and_path_matching_edge_cases(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/#top", "net", "/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "x://É.org/fr/a\nb://c.net/",
            "É.org",
            "/fr/a\nb://c.net/",
            "org/fr/",
            "allow",
        ),
        ("://a.net/" + "p" * 99_999, "a.net", "/" + "p" * 99_999, "net/", "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    result_df = run_url_filter(spark, [(key, case[0]) for key, case in rows], URL_RULES)
    assert_rows_equal(result_df, [(key, *case[1:]) for key, case in rows])
    assert not re.search("Join|Exchange|Python|Arrow", explain_plan(result_df))

    joined_df = run_url_filter(
        spark, [(key, case[0]) for key, case in rows], URL_RULES, by_joins=True
    )
    assert_rows_equal(joined_df, result_df)
    assert "Join" in explain_plan(joined_df) and not re.search(
        "Python|Arrow", explain_plan(joined_df)
    )
    with pytest.raises(ConfigurationError, match="split the list"):
        run_url_filter(spark, [], URL_RULES, max_bytes=0)


@pytest.mark.parametrize("options", [{"error_rate": 0.1}, {"by_joins": True}], ids=str)
def test_random_rules_match_brute_force_reference(spark, options):
    rng = random.Random(6)

    def random_host_and_path(max_segments):
        host = ".".join(
            rng.choices(["a", "b", "cc", "d", "e"], k=rng.randint(2, max_segments))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/yy"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    pages = [random_host_and_path(5) for _ in range(3000)]
    expected = []
    for key, (host, path) in enumerate(pages):
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                host_suffix + path_prefix,
                verdict,
            )
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        expected.append(
            (key, host, path, *max(matching_rules, default=(None, "review"))[-2:])
        )
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "x", "block"),
        ("a", "/", None),
    ]
    urls = [(key, f"https://{host}{path}") for key, (host, path) in enumerate(pages)]
    assert_rows_equal(
        run_url_filter(spark, urls, rules + invalid_rules, default="review", **options),
        expected,
    )


def test_handles_empty_pages_or_rules(spark):
    assert not run_url_filter(spark, [], URL_RULES).collect()
    assert_rows_equal(
        run_url_filter(spark, [(1, "a://b/c")], []), [(1, "b", "/c", None, "allow")]
    )
