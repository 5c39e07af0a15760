"""Queries that run data quality checks on the source data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from navloom.plans.inputs import cleaned
from navloom.scratch import new_scratch_path
from navloom.sources.parquet import read_raw_tables, read_table, table_path

logger = logging.getLogger(__name__)
