"""Joins for large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, explode, lit, pmod, sequence

# Maximum number of short keys to broadcast. Above this, streaming joins replicate keys per salt.
MAX_BROADCAST_KEYS = 1_000_000
N_SALTS = 64


def lookup(
    facts: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts that may have hot keys to a lookup table with few rows per key.

    Spark broadcasts the table if it is below the session's broadcast threshold. Otherwise adaptive
    query execution (AQE) splits skewed partitions across tasks, but only if neither the operator
    before the join nor the one after it relies on the join's partitioning. An adjacent aggregate on
    the same keys would, so the join uses an extra derived key that no other operator shares.
    """
    key_hash = F.hash(*keys).alias("_spread")
    joined = facts.select("*", key_hash).join(
        lookup_table.select("*", key_hash), [*keys, "_spread"], how
    )
    added_cols = [
        name for name in joined.columns if name not in {*facts.columns, "_spread"}
    ]
    return joined.select(*facts.columns, *added_cols)


def hash_lookup(
    facts: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup` as a hash join on a narrow table, so facts are never buffered or sorted.

    AQE detects skew by compressed size, so it can leave millions of fact rows for one task to sort.
    Here the table is counted and broadcast if it is within a fixed limit. A larger table uses a
    shuffle hash join, where each task holds only its own partition of the table.
    """
    join_hint = (
        "broadcast" if lookup_table.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )
    return lookup(facts, lookup_table.hint(join_hint), keys, how)


def stream_semi_join(
    facts: DataFrame, keys_df: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Semi join facts to ``keys_df``, broadcasting or salting the keys to avoid skew.

    Intended for stateful streaming queries, where AQE cannot handle skew for :func:`lookup`.
    """
    if keys_df.count() <= max_broadcast:
        return facts.join(broadcast(keys_df), keys_df.columns, "left_semi").select(
            *facts.columns
        )
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), lit(N_SALTS)))
    salted_keys = keys_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(N_SALTS - 1)))
    )
    return salted_facts.join(
        salted_keys.hint("merge"), salted_keys.columns, "left_semi"
    ).select(*facts.columns)


def prune_to_date_range(stored: DataFrame, arrived: DataFrame, date: str) -> DataFrame:
    """Filter ``stored`` to the date range of ``arrived``, including null dates if it has any.

    The bounds are pushed down as literals, so the scan skips files outside the range.
    """
    date_col = col(date)
    min_date, max_date, has_null_dates = arrived.agg(
        F.min(date_col), F.max(date_col), bool_or(date_col.isNull())
    ).first()
    in_range = date_col.between(lit(min_date), lit(max_date))
    return stored.filter(in_range | date_col.isNull() if has_null_dates else in_range)


def latest_snapshot(df: DataFrame, date: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the rows with the latest date for each key, or overall if no keys are given."""
    latest_dates = df.groupBy(*keys).agg(F.max(date).alias(date))
    return lookup(df, latest_dates, [*keys, date], "left_semi")


def lookup_with_suffixes(
    facts: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str],
) -> DataFrame:
    """Run an inner :func:`lookup`, adding suffixes to the non-key columns present on both sides."""
    shared_cols = (set(facts.columns) & set(lookup_table.columns)) - set(keys)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for side, suffix in zip((facts, lookup_table), suffixes, strict=True)
    )
    return lookup(left, right, keys)
