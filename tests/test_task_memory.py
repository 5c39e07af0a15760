"""Test that no task aggregates an entire file split on high-cardinality keys."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from navloom.operators import dedup
from tests.comparing import assert_rows_equal

SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

TRANSACTION_QUERIES = [
    "approx_investor_reach",
    "category_flows_vs_industry",
    "clean_transactions",
    "fund_monthly_flows",
    "investor_segments",
    "transaction_type_share",
]


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, configure, monkeypatch
):
    configure(SMALL_TASK_SETTINGS)
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 20_000)
    df = spark.range(80_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, id, 0) AS key"
    )
    assert (
        largest_partition_share(dedup.split_duplicate_candidates(df, ["key"])[0]) < 0.5
    )
    assert_rows_equal(dedup.deduplicate_rows(df, ["key"]), spark.range(0, 80_000, 100))
