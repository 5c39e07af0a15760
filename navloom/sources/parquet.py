"""Readers for raw Parquet tables, each stored as a file or directory named ``<name>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from navloom.sources.datasets import Tables, to_ddl
from navloom.sources.files import file_stream_reader


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether the path refers to a Parquet table rather than source CSV files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read a table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(to_ddl(columns)).parquet(path)


def read_fund_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read fund codes from either the raw fund table or the warehouse fund dimension."""
    return read_table(spark, path, {"amfi_code": "string"})


def read_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the ten raw datasets in ``data_dir``."""
    return Tables(
        lambda dataset: read_table(
            spark, table_path(data_dir, dataset.name), dataset.raw_columns
        )
    )


def stream_table(
    columns: Mapping[str, str], spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, treating each new file as a delivery."""
    # A file stream rejects the path of a single file, but accepts a glob that matches it.
    path_glob = re.sub(r"(\w)/*\Z", r"[\1]", path)
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(columns))
        .parquet(path_glob)
    )
