"""Tests for quality rule metrics, short-circuiting and ordering, using synthetic texts."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict

import pytest

from navloom.llm import quality_rules
from navloom.llm.quality_rules import STANDARD_RULES, TextMetrics, RuleEstimate
from tests.comparing import assert_rows_equal
from tests.llm.corpus import edge_case_rows, documents, random_text

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", (0, 0, 0, 0, 0)),
        (" \n \n\t\n", (0, 0, 0, 0, 0)),
        ("é😀\xa0a\x1cb\v<c>", (2, 9, 2, 0, 0)),
        ("a b c a b c d", (7, 7, 0, 0, 6)),
        ("a a a", (3, 3, 0, 0, 0)),
        ("a a a a", (4, 4, 0, 0, 4)),
        ("a b\na b \na b\n\n\nA b\na b", (10, 10, 0, 2, 9)),
    ],
)
def test_metrics_match_hand_computed_values(text, expected):
    assert tuple(TextMetrics(text.encode())[name] for name in BASE_METRICS) == expected


def test_each_rule_rejects_violations_and_accepts_boundary_values(spark):
    rng = random.Random(7)
    words = random_text(rng, 100).split()
    texts_by_reason = {
        None: [" ".join(words[:50]), " ".join(words[:75] + words[:25])],
        "too_short": [" ".join(words[:49]), "", None],
        "repeated_words": [" ".join(words[:74] + words[:26])],
        "repeated_lines": [" ".join(words) + "\nmenu" * 5],
        "word_length": [" ".join(word * 5 for word in words)],
        "symbols": [" | ".join(words)],
        "capitals": [" ".join(words).upper()],
        "few_letters": [" ".join(map(str, range(100, 200)))],
    }
    cases = [
        (reason, text) for reason in texts_by_reason for text in texts_by_reason[reason]
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )
    expected = [
        (doc_id, reason, reason is None) for doc_id, (reason, _) in enumerate(cases)
    ]
    assert_rows_equal(quality_rules.run_cascade(docs_df, STANDARD_RULES), expected)


def test_orders_rules_by_rejection_rate_per_unit_cost():
    estimates = [
        ("idle", 0, 9),
        ("sure", 0.9, 900),
        ("quick", 0.1, 10),
        ("idle and cheap", 0, 1),
    ]
    ordered = quality_rules.order_rules(
        [RuleEstimate(*estimate) for estimate in estimates]
    )
    assert ordered == ["quick", "sure", "idle and cheap", "idle"]


def test_cheap_rule_short_circuits_expensive_rule(spark):
    rules = {
        "costly": lambda metrics: sum(range(300_000)) > 0 and metrics["n_words"] < 3,
        "cheap": lambda metrics: metrics["n_words"] < 2,
    }
    docs_df = documents(
        spark, [(doc_id, "word " * (doc_id % 4)) for doc_id in range(80)]
    )
    estimates = quality_rules.estimate_rules(docs_df, rules)
    assert [estimate[:2] for estimate in estimates] == [
        ("costly", 0.75),
        ("cheap", 0.5),
    ]
    reasons_df = quality_rules.apply_rules(docs_df, rules, sample_size=30).select(
        "doc_id", "rejected_by"
    )
    assert_rows_equal(
        reasons_df,
        [
            (doc_id, ["cheap", "cheap", "costly", None][doc_id % 4])
            for doc_id in range(80)
        ],
    )

    guarded_rules = {
        "empty": lambda metrics: not metrics["n_words"],
        "fails on empty texts": lambda metrics: 1 / metrics["n_words"] > 1,
    }
    assert (
        quality_rules.run_cascade(docs_df, guarded_rules).filter("kept").count() == 60
    )


def reference_quality_metrics(text):
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigram_positions = defaultdict(list)
    for i in range(len(words) - 2):
        trigram_positions[" ".join(words[i : i + 3])] += [i, i + 1, i + 2]
    return {
        "n_words": len(words),
        "n_lines": len(lines),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_capitals": sum("A" <= char <= "Z" for char in text),
        "n_non_letters": sum(
            char in string.digits + string.punctuation for char in text
        ),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(
            {
                i
                for positions in trigram_positions.values()
                if len(positions) > 3
                for i in positions
            }
        ),
    }


def test_metrics_match_reference_implementation():
    rng = random.Random(24)
    fragments = [*"   \n\n\t\r\v\x1c\x85\xa0aaaZÉ😀7#<,", "a b c "]
    for _ in range(2000):
        text = "".join(rng.choices(fragments, k=rng.randrange(60)))
        expected = reference_quality_metrics(text)
        assert {name: TextMetrics(text.encode())[name] for name in expected} == expected


def test_edge_case_rows_match_evaluating_all_rules(spark):
    expected = []
    for doc_id, text in edge_case_rows():
        metrics = reference_quality_metrics(text or "")
        is_kept = not any(rule(metrics) for rule in STANDARD_RULES.values())
        expected.append((doc_id, *(metrics[name] for name in BASE_METRICS), is_kept))
    result_df = quality_rules.apply_rules(
        documents(spark, edge_case_rows()), report=BASE_METRICS
    )
    assert_rows_equal(result_df.drop("rejected_by"), expected)
    assert not quality_rules.apply_rules(documents(spark, [])).collect()
