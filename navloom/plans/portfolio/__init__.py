"""Queries on fund holdings and on similarity between funds of the same fund house."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from navloom.plans.inputs import cleaned
