"""Allowlist and blocklist filtering of pages by URL, using Spark expressions instead of a join.

Each URL yields a few candidate keys: a host suffix followed by a path prefix, one per distinct rule
shape. One Bloom filter cascade over the keys of all pages determines exactly which keys are rules,
and a second over the rules determines which of those block. With tens of millions of rules the
filters are too large to ship with the tasks, so callers can opt for joins instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    max_by,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from navloom.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from navloom.llm.columns import ascii_lower
from navloom.operators.joins import lookup
from navloom.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    error_rate: float = 2**-8,
    max_bytes: int = MAX_CASCADE_BYTES,
    by_joins: bool = False,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``page_id`` and ``url``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest match wins, with ties
    going to the longer host, and a rule listed with both verdicts blocks. A null path matches every
    path. Rules with no host, an unknown verdict or a path missing its leading slash are ignored.

    Unmatched pages, including those with a null or malformed URL, get the ``default`` verdict and a
    null rule. Duplicate pages are preserved. ``error_rate`` trades filter size against the number
    of filters. A cascade larger than ``max_bytes`` raises :class:`CascadeTooLargeError`;
    ``by_joins`` gives the same result without a cascade. Other columns are ignored, and empty input
    gives empty output.
    """
    rules = materialize(_filter_valid_rules(rules))
    rule_shapes = rules.select("n_labels", "path_length").distinct().collect()
    parsed_pages = pages.select("page_id", *split_url("url"))
    keys = _candidate_keys(rule_shapes)
    if by_joins:
        return _classify_with_joins(parsed_pages, keys, rules, default)

    universe = parsed_pages.select(explode(keys).alias("key"))
    cascade_options = {"error_rate": error_rate, "max_bytes": max_bytes}
    rule_cascade = build_cascade(
        rules,
        universe,
        universe_size=pages.count() * len(rule_shapes),
        **cascade_options,
    )
    block_cascade = build_cascade(
        rules.filter(col("verdict") == BLOCK), rules, **cascade_options
    )

    best_match = array_max(
        transform(F.filter(keys, rule_cascade.contains), _rule_precedence)
    )["key"]
    verdict = _verdict(block_cascade.contains(col("rule")), default)
    return parsed_pages.withColumn("rule", best_match).withColumn("verdict", verdict)


def _classify_with_joins(
    parsed_pages: DataFrame, keys: Column, rules: DataFrame, default: str
) -> DataFrame:
    """Match rules once per distinct key list, so that hot hosts do not skew the rule lookup."""
    keyed_pages = parsed_pages.withColumn("keys", keys)
    probes = keyed_pages.select("keys").distinct().withColumn("key", explode("keys"))
    rules_by_key = rules.groupBy("key").agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )
    best_match = max_by(
        struct(col("key").alias("rule"), "blocks"), _rule_precedence(col("key"))
    )
    matches = (
        lookup(probes, rules_by_key, ["key"])
        .groupBy("keys")
        .agg(best_match.alias("best"))
    )
    joined = lookup(keyed_pages, matches.select("keys", "best.*"), ["keys"], "left")
    return joined.withColumn("verdict", _verdict(col("blocks"), default)).drop(
        "keys", "blocks"
    )


def _rule_precedence(key: Column) -> Column:
    host_length = length(substring_index(key, "/", 1))
    return struct(length(key), host_length, key.alias("key"))


def _verdict(is_blocked: Column, default: str) -> Column:
    return when(col("rule").isNull(), default).when(is_blocked, BLOCK).otherwise(ALLOW)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    return rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
        "verdict",
    )


def _candidate_keys(rule_shapes: list[tuple[int, int]]) -> Column:
    """Build a page's lookup key for each of the few (host label count, path length) rule shapes."""
    keys = [
        concat(
            substring_index("host", ".", -n_labels), substring("path", 1, path_length)
        )
        for n_labels, path_length in sorted(rule_shapes)
    ]
    return array_distinct(array(*keys).cast("array<string>"))
