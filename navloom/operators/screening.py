"""Bloom filter that selects candidate rows for an exact join or aggregation without a shuffle."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

# Maximum filter size in 64-bit words. The false positive rate is about 5% at five million hashes.
BLOOM_FILTER_WORDS = 2**19


def split_by_bloom_filter(
    df: DataFrame,
    row_hash: Column,
    hashes_df: DataFrame,
    n_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (possible matches, definite non-matches) by their 64-bit hash.

    ``hashes_df`` is broadcast as a Bloom filter of bounded size. There are no false negatives; a
    saturated filter only adds false positives to the first result. Each result scans ``df``.
    """
    build_hash = col(*hashes_df.columns)
    probe_hash = col("_hash")
    hashes_by_word = hashes_df.groupBy(pmod(build_hash, lit(n_words)).alias("_word"))
    bloom_df = broadcast(hashes_by_word.agg(bit_or(_bits(build_hash)).alias("_bits")))
    join_condition = pmod(probe_hash, lit(n_words)) == col("_word")
    probed_df = df.withColumn("_hash", row_hash).join(bloom_df, join_condition, "left")
    might_match = (
        col("_bits").bitwiseAND(_bits(probe_hash)).eqNullSafe(_bits(probe_hash))
    )
    temp_cols = ("_hash", "_word", "_bits")
    return probed_df.filter(might_match).drop(*temp_cols), probed_df.filter(
        ~might_match
    ).drop(*temp_cols)


def _bits(hash_value: Column) -> Column:
    positions = (
        shiftright(hash_value, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
