"""Heuristic quality rules, evaluated as a short-circuiting filter cascade.

Each rule's cost and rejection rate are estimated on a sample. Rules then run in descending order
of rejection rate per unit cost, and evaluation stops at the first rule that rejects a text.
Metrics are computed lazily, so texts rejected early skip the expensive ones. Rule order affects
the runtime and the reported rejection reason, but never whether a text is kept.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, inline

from navloom.llm.texts import WHITESPACE, map_texts
from navloom.llm.training import hash_uniform

MIN_WORDS = 50
MAX_REPEAT_PCT = 50

SYMBOLS = b"#*$%&|<>"

# Continuation bytes never start a character, so they are excluded from character counts.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetrics(dict):
    """Metrics for one text, keyed by name. Each is computed on first access and cached."""

    def __init__(self, text: bytes) -> None:
        super().__init__()
        self.text = text

    def __missing__(self, name: str) -> int | list[bytes]:
        self[name] = TEXT_METRICS[name](self)
        return self[name]

    def count(self, byte_set: bytes) -> int:
        """Count the bytes of the text that are in ``byte_set``."""
        return len(self.text) - len(self.text.translate(None, byte_set))


def _count_repeated_trigram_words(text: TextMetrics) -> int:
    """Count the words covered by a word trigram that occurs more than once in the text."""
    words = text["words"]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})


# Words are split on ASCII whitespace, and blank lines are ignored.
TEXT_METRICS: dict[str, Callable[[TextMetrics], int | list[bytes]]] = {
    "words": lambda text: text.text.split(),
    "lines": lambda text: [line for line in text.text.split(b"\n") if line.strip()],
    "n_words": lambda text: len(text["words"]),
    "n_lines": lambda text: len(text["lines"]),
    "word_chars": lambda text: len(text.text)
    - text.count(WHITESPACE + _UTF8_CONTINUATION_BYTES),
    "n_symbols": lambda text: text.count(SYMBOLS),
    "n_capitals": lambda text: text.count(string.ascii_uppercase.encode()),
    "n_non_letters": lambda text: text.count(
        (string.digits + string.punctuation).encode()
    ),
    "n_dup_lines": lambda text: text["n_lines"] - len(set(text["lines"])),
    "n_repeat_words": _count_repeated_trigram_words,
}

Rules = Mapping[str, Callable[[TextMetrics], bool]]

# Each predicate returns True if the text should be rejected.
STANDARD_RULES: Rules = {
    "too_short": lambda text: text["n_words"] < MIN_WORDS,
    "repeated_words": lambda text: 100 * text["n_repeat_words"]
    > MAX_REPEAT_PCT * text["n_words"],
    "repeated_lines": lambda text: text["n_dup_lines"] > 0.5 * text["n_lines"],
    "word_length": lambda text: not 2
    <= text["word_chars"] / max(text["n_words"], 1)
    <= 12,
    "symbols": lambda text: text["n_symbols"] > 0.1 * text["n_words"],
    "capitals": lambda text: text["n_capitals"] > 0.5 * text["word_chars"],
    "few_letters": lambda text: text["n_non_letters"] > 0.5 * text["word_chars"],
}


class RuleEstimate(NamedTuple):
    """A rule's rejection rate on the sample and its mean CPU time per text in nanoseconds."""

    name: str
    selectivity: float
    cost: float


def apply_rules(
    documents: DataFrame,
    rules: Rules = STANDARD_RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, the metrics in ``report``, ``rejected_by`` and ``kept`` for each row.

    Every row is evaluated on its full text; a sample of about ``sample_size`` rows determines the
    rule order. All metrics are 0 for null or empty text, and duplicate rows get the same result.
    ``rejected_by`` is the first rule in the cascade to reject the text, so it may differ between
    runs if several rules match. Other columns are ignored, and empty input gives empty output.
    """
    estimates = estimate_rules(documents, rules, report=report, sample_size=sample_size)
    cascade = {name: rules[name] for name in order_rules(estimates)}
    return run_cascade(documents, cascade, report=report)


def estimate_rules(
    documents: DataFrame,
    rules: Rules,
    *,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> list[RuleEstimate]:
    """Profile each rule in isolation on a sample, excluding the cost of metrics in ``report``."""

    def profile_rules(text: bytes) -> list[tuple[str, bool, int]]:
        precomputed = TextMetrics(text)
        precomputed.update({name: precomputed[name] for name in report})
        results = []
        for name, predicate in rules.items():
            metrics = TextMetrics(text)
            metrics.update(precomputed)
            start_ns = time.thread_time_ns()
            results.append(
                (name, bool(predicate(metrics)), time.thread_time_ns() - start_ns)
            )
        return results

    def profile_batch(texts: list[bytes]) -> pa.Array:
        result_type = pa.struct(
            {"name": pa.string(), "rejected": pa.bool_(), "cost": pa.int64()}
        )
        return pa.array(map(profile_rules, texts), pa.list_(result_type))

    sample_df = documents.filter(
        hash_uniform("doc_id") * documents.count() < sample_size
    )
    profiles = map_texts(
        profile_batch,
        "text",
        "array<struct<name: string, rejected: boolean, cost: long>>",
    )
    by_rule = sample_df.select(inline(profiles)).groupBy("name")
    stats_df = by_rule.agg(avg(col("rejected").cast("int")), avg("cost"))
    stats_by_rule = {row.name: row for row in stats_df.collect()}
    return [RuleEstimate(*stats_by_rule.get(name, (name, 0.0, 0.0))) for name in rules]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[str]:
    """Return rule names by descending rejection rate per unit cost, cheapest first on ties."""
    ranked = sorted(
        estimates, key=lambda rule: (-rule.selectivity / max(rule.cost, 1), rule.cost)
    )
    return [rule.name for rule in ranked]


def run_cascade(
    documents: DataFrame, rules: Rules, *, report: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`apply_rules`, but evaluate the rules in the order given."""

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next(
            (name for name, predicate in rules.items() if predicate(metrics)), None
        )
        return *(metrics[name] for name in report), rejected_by

    def evaluate_batch(texts: list[bytes]) -> pa.Array:
        fields = dict.fromkeys(report, pa.int64()) | {"rejected_by": pa.string()}
        return pa.array(map(evaluate_text, texts), pa.struct(fields))

    metrics_ddl = "".join(f"{name}: long, " for name in report)
    verdict = map_texts(
        evaluate_batch, "text", f"struct<{metrics_ddl}rejected_by: string>"
    )
    result_df = documents.select("doc_id", verdict.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return result_df.withColumn("kept", col("rejected_by").isNull())
