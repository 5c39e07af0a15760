"""Test that physical plans are suitable for large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from navloom.analytics import performance
from navloom.operators.dedup import unseen_rows
from navloom.operators.joins import lookup, stream_semi_join
from navloom.plans.catalog import named_queries
from navloom.plans.statements import statement
from tests.building import transactions
from tests.comparing import explain_plan

QUERIES = named_queries()
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        NO_BROADCAST_SETTINGS
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts = spark.range(90_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    max_df = facts.groupBy("key").agg(F.max("value").alias("highest"))
    result = (
        lookup(facts, max_df, ["key"])
        .groupBy("key")
        .agg(count_if(expr("value < highest")))
    )
    assert dict(result.collect())[0] == 29_999
    assert "SortMergeJoin(skew=true)" in explain_plan(result)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_hot_key_is_salted_when_aqe_is_disabled(spark, configure, max_broadcast):
    configure({"spark.sql.adaptive.enabled": "false"})
    facts = spark.range(9000, numPartitions=8).selectExpr(
        "id", "if(id < 8000, 0, id) AS key"
    )
    matched = stream_semi_join(
        facts, spark.range(0, 9000, 10).toDF("key"), max_broadcast
    )
    sizes = [
        size for _, size in matched.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        matched.columns == facts.columns
        and sum(sizes) == 8100
        and max(sizes) < 8100 / 3
    )
