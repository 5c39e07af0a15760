"""Helpers for writing job outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from navloom.concurrency import map_concurrently
from navloom.sources.csv_files import read_csv, write_csv

logger = logging.getLogger(__name__)

Results = Mapping[str, Callable[[], DataFrame]]


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect a small job summary so it stays usable after intermediate tables are released."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def publish_results(
    spark: SparkSession,
    output_dir: str,
    results: Results,
    compressed: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Compute each result, overwrite its CSV dataset in ``output_dir`` and read it back.

    Results listed in ``compressed`` are written as ``.csv.gz`` files.
    """

    def write_result(name: str) -> DataFrame:
        df, path = results[name](), f"{output_dir}/{name}"
        write_csv(df, path, mode="overwrite", compressed=name in compressed)
        logger.info("Wrote %s", path)
        return read_csv(spark, path, dict(df.dtypes))

    return map_concurrently(spark, write_result, results)


def store_table(output_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a Parquet table and read it back. Use this for results too large for CSV."""
    path = f"{output_dir}/{name}"
    df.write.parquet(path, mode="overwrite")
    logger.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
