"""Queries that profile the cleaned tables, identified by their warehouse table names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from navloom.concurrency import map_concurrently
from navloom.plans.inputs import cleaned
from navloom.scratch import materialize
from navloom.sources.datasets import HOLDINGS, NAV, TRANSACTIONS


def _materialize_tables(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    # Profiling makes several passes, and cleaning these two tables requires large shuffles.
    expensive_tables = (NAV.table, TRANSACTIONS.table)
    return tables | map_concurrently(
        spark, lambda name: materialize(tables[name]), expensive_tables
    )
