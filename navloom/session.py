"""SparkSession setup and default configuration for navloom jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's default 64 MiB Arrow batch uses several times that per core, in the JVM and in Python.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **SMALL_BATCH_SETTINGS,
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it.

    The default settings do not affect results, so the jobs also work with any other session.
    """
    builder = SparkSession.builder.appName("navloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing = _missing_settings(spark, settings)
    try:
        for name, value in missing.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def with_default_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a session that uses ``settings`` as defaults for unset keys.

    Missing settings are applied to a copy of the session, so the caller's session is unchanged.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    if not (missing := _missing_settings(spark, settings)):
        return df
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | missing
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
