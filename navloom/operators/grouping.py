"""Repartition rows ahead of high-cardinality aggregations.

Spark partially aggregates each file split before the shuffle. With very many groups this saves
little, and a task holds its whole split in memory, however many rows it decompresses to.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

# Target number of narrow rows per aggregation task.
GROUPED_ROWS = 1_000_000

# Number of hash buckets for keys: more than the number of tasks, yet cheap to shuffle.
N_HASH_SLOTS = 2**16


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance to the session's advisory partition size, co-locating each key's rows if they fit.

    A downstream aggregation cannot rely on this partitioning, so Spark is free to split a hot key.
    The aggregation shuffles again, so use this when the partial aggregates are few or small.
    """
    bucket = pmod(xxhash64(*keys), lit(N_HASH_SLOTS))
    return df.withColumn("_place", bucket).hint("rebalance", "_place").drop("_place")


def repartition_for_grouping(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition roughly ``n_rows`` rows by ``keys``, with about ``GROUPED_ROWS`` per partition.

    A subsequent aggregation on the keys reuses the partitioning. Use this for groups of a few rows
    each. Input that fits in one task is returned unchanged.
    """
    n_partitions = n_rows // GROUPED_ROWS + 1
    return df if n_partitions == 1 else df.repartition(n_partitions, *keys)


def count_distinct_rows(df: DataFrame, n_rows: int, count_col: str) -> DataFrame:
    """Count the occurrences of each distinct row among roughly ``n_rows`` rows of string columns.

    Handles any mix of hot and rare keys. Each Arrow batch is pre-aggregated, so a hot key is
    emitted only once per batch. The partial counts are then shuffled with
    :func:`repartition_for_grouping` and summed.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([([], "count_all")]).to_batches()

    keys = df.columns
    if n_rows < GROUPED_ROWS:
        return df.groupBy(*keys).agg(count("*").alias(count_col))
    schema = df.withColumn("count_all", lit(0).cast("bigint")).schema
    partial_counts = repartition_for_grouping(
        df.mapInArrow(count_batches, schema), n_rows, *keys
    )
    return partial_counts.groupBy(*keys).agg(F.sum("count_all").alias(count_col))
