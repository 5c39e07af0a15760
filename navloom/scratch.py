"""Intermediate tables stored in the cluster's shared scratch directory to survive executor loss."""

from __future__ import annotations

import atexit
import functools
import gc
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from navloom.errors import ConfigurationError
from navloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Directories of the tables materialized within the innermost :func:`releasing` block.
_created_dirs: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("made")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset, and then gets a temporary folder of this process.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return f"file://{_local_temp_dir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it can be reused without recomputation.

    This truncates the lineage and gives the optimizer accurate size statistics. The result is read
    in the DataFrame's own session unless ``spark`` is given.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark, "table")
    _created_dirs.get([]).append((spark, path))
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def releasing() -> Iterator[None]:
    """Delete the tables materialized in the ``with`` block or decorated function when it exits.

    DataFrames that read those tables must not be used afterwards.
    """
    token = _created_dirs.set(created_dirs := [])
    try:
        yield
    finally:
        _created_dirs.reset(token)
        for spark, path in created_dirs:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up unreferenced shuffle files.

    Spark only detects these files on a driver GC, which could otherwise be 30 minutes away.
    """
    gc.collect()
    # The session keeps a reference to its most recent query, so run a trivial one to replace it.
    spark.range(0, 1, numPartitions=1).collect()
    spark._jvm.System.gc()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@functools.cache
def _local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="navloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
