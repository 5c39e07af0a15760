"""Partition tables by month or hash bucket so that readers can prune partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from navloom.functions.dates import month_label

PARTITION_COLUMN = "part"

# Spark splits a skewed shuffle partition only at map task boundaries, and with date-ordered input
# one task sends its whole file split to a single month. So partitions are salted, with one slice
# per ROWS_PER_SLICE table rows, up to MAX_SLICES, which makes any split small enough to sort.
ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 16


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by the month of ``column``, or by its hash if ``n_buckets`` is set."""

    column: str
    n_buckets: int | None = None

    def label(self) -> Column:
        """Return an expression for each row's partition value."""
        if self.n_buckets:
            return pmod(xxhash64(self.column), lit(self.n_buckets)).cast("string")
        return coalesce(month_label(self.column), lit("undated"))

    def labels_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values, bounded by the number of months or buckets."""
        return [label for (label,) in df.select(self.label()).distinct().collect()]

    def folders_of(self, df: DataFrame) -> set[str]:
        """Return the directory names of the partitions present in ``df``."""
        return {f"{PARTITION_COLUMN}={label}" for label in self.labels_of(df)}

    def writer(
        self, df: DataFrame, *sort_cols: str, gather: bool = True, n_rows: int = 0
    ) -> DataFrameWriter:
        """Return a writer that produces a few sorted files per partition. Spark splits large ones.

        If ``gather`` is false, there is no shuffle and each task writes a file per partition it
        holds. If ``n_rows`` is large, the shuffle is salted by the first of ``sort_cols``.
        """
        labelled_df = df.withColumn(PARTITION_COLUMN, self.label())
        output_df = (
            _rebalance_for_write(labelled_df, sort_cols[:1], n_rows)
            if gather
            else labelled_df
        )
        writer = output_df.sortWithinPartitions(
            PARTITION_COLUMN, *sort_cols
        ).write.partitionBy(PARTITION_COLUMN)
        # Force static mode so that an overwrite never keeps partitions from an aborted attempt.
        return writer.option("partitionOverwriteMode", "static")


def read_parquet_dirs(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Recursively read all Parquet files under ``paths``, without partition discovery."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _rebalance_for_write(
    df: DataFrame, salt_cols: Sequence[str], n_rows: int
) -> DataFrame:
    n_slices = min(n_rows // ROWS_PER_SLICE + 1, MAX_SLICES)
    if n_slices == 1 or not salt_cols:
        return df.hint("rebalance", PARTITION_COLUMN)
    salted_df = df.withColumn("_slice", pmod(xxhash64(*salt_cols), lit(n_slices)))
    return salted_df.hint("rebalance", PARTITION_COLUMN, "_slice").drop("_slice")
