"""Detect and remove duplicate keys and rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from navloom.errors import ValidationError
from navloom.operators.frames import columns_of_type
from navloom.operators.grouping import gathered
from navloom.operators.joins import lookup, prune_to_date_range
from navloom.operators.screening import split_by_bloom_filter

# Maximum number of 8-byte row hashes to broadcast.
MAX_BROADCAST_HASHES = 2_000_000

# Target number of rows or row hashes per aggregation task.
ROWS_PER_TASK = 1_000_000


def split_duplicate_candidates(
    df: DataFrame, hash_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows known to be unique.

    Only hashes of ``hash_cols`` are shuffled to find the candidates. Any columns give a correct
    result, but more selective ones yield fewer candidates. If the input fits in one task, every row
    is a candidate. The input is scanned several times.
    """
    n_partitions = df.count() // ROWS_PER_TASK + 1
    if n_partitions == 1:
        return df, df.limit(0)
    row_hash = xxhash64(*hash_cols)
    # Few hashes repeat, so map-side aggregation would only hold a whole file split in memory.
    hashes = df.select(row_hash.alias("hash")).repartition(n_partitions, "hash")
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1").drop("count")
    candidates, unique_rows = split_by_bloom_filter(df, row_hash, duplicate_hashes)
    # Rebalance, because a batch delivered twice turns whole file splits into candidates.
    return gathered(candidates, *df.columns), unique_rows


def deduplicate_rows(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Deduplicate like ``distinct``, but shuffle full rows only for possible duplicates.

    The candidates come from :func:`split_duplicate_candidates`.
    """
    candidates, unique_rows = split_duplicate_candidates(df, hash_cols)
    # distinct() normalises -0.0 to 0.0. Adding 0.0 does the same for the rows that bypass it.
    normalised_doubles = {
        name: col(name) + 0.0 for name in columns_of_type(df, DoubleType)
    }
    return unique_rows.withColumns(normalised_doubles).union(candidates.distinct())


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each key. ``order_col`` must be unique.

    Uses an aggregate rather than a window, so duplicate keys are combined before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in {*keys, order_col}]
    first_values = [min_by(name, order_col).alias(name) for name in value_cols]
    return (
        df.groupBy(*keys)
        .agg(F.min(order_col).alias(order_col), *first_values)
        .select(*df.columns)
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add an ``is_repeat`` column that is true for rows :func:`first_per_key` would remove."""
    keyed = df.withColumn("_key", struct(*keys))
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(order_col).alias("_first"), count("*").alias("_copies"))
        .filter(col("_copies") > 1)
        .select(struct(*keys).alias("_key"), "_first")
    )
    is_duplicate = coalesce(col(order_col) > col("_first"), lit(False))
    return lookup(keyed, duplicate_keys, ["_key"], "left").select(
        *df.columns, is_duplicate.alias("is_repeat")
    )


def require_unique(df: DataFrame, key: str, name: str) -> None:
    """Raise :class:`ValidationError`, labelled with ``name``, if ``key`` has duplicate values."""
    duplicate = df.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise ValidationError(
            f"{name}: {key} {duplicate[key]!r} occurs {duplicate['count']} times."
        )


def unseen_rows(
    arrived: DataFrame,
    stored: DataFrame,
    date: str,
    max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the rows of ``arrived`` not in ``stored``, using a null-safe anti join on all columns.

    ``stored`` is assumed to be much larger, so it is pruned to the date range of ``arrived`` and
    prefiltered by row hash before the shuffle. The prefilter is a broadcast semi join, or a Bloom
    filter above ``max_broadcast`` incoming rows. ``arrived`` is scanned several times.
    """
    candidates = prune_to_date_range(stored, arrived, date)
    row_hash = xxhash64(*arrived.columns).alias("_hash")
    hashes = arrived.select(row_hash)
    if arrived.count() <= max_broadcast:
        candidates = candidates.select("*", row_hash).join(
            broadcast(hashes), "_hash", "left_semi"
        )
    else:
        candidates, _ = split_by_bloom_filter(candidates, row_hash, hashes)
    join_conditions = [
        col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in arrived.columns
    ]
    return arrived.alias("new").join(
        candidates.alias("old"), join_conditions, "left_anti"
    )
