"""Queries that score, rank and recommend funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from navloom.analytics.performance import fund_metrics
from navloom.plans.inputs import cleaned, materialize_metrics
