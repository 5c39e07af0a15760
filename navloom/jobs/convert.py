"""Conversion job: convert raw CSV datasets to the raw Parquet tables read by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navloom.concurrency import map_concurrently
from navloom.operators.frames import row_counts
from navloom.operators.ranking import number_rows
from navloom.scratch import materialize, releasing
from navloom.sources.csv_files import (
    ROWS_PER_BLOCK,
    locate,
    parse_raw_text,
    read_raw_text,
)
from navloom.sources.csv_records import with_row_ids
from navloom.sources.datasets import DATASETS, LINE_NO, Dataset
from navloom.sources.parquet import read_raw_tables, table_path


@releasing()
def run(spark: SparkSession, raw_dir: str, data_dir: str) -> DataFrame:
    """Write the raw datasets, typed but not cleaned, as new tables and return their row counts.

    Order-sensitive datasets get row numbers that start at 1 and continue across all their files.
    """

    def convert_dataset(dataset: Dataset) -> None:
        raw_df = read_raw_text(spark, locate(spark, raw_dir, dataset), dataset)
        df = parse_raw_text(raw_df, dataset)
        if dataset.ordered:
            # Blank lines and multiline records leave gaps in a block's positions, so reassign ids.
            blocks_df = df.withColumn(
                "block", col(LINE_NO) - col(LINE_NO) % ROWS_PER_BLOCK
            )
            sorted_df = blocks_df.repartition("block").sortWithinPartitions(LINE_NO)
            df = number_rows(materialize(with_row_ids(sorted_df)), [], LINE_NO)
        df.select(*dataset.raw_columns).write.parquet(
            table_path(data_dir, dataset.name)
        )

    map_concurrently(spark, convert_dataset, DATASETS)
    raw_tables = read_raw_tables(spark, data_dir)
    return row_counts(
        {dataset.name: raw_tables[dataset] for dataset in DATASETS}, "dataset"
    )
