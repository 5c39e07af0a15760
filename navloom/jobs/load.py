"""Load job: overwrite the ten warehouse tables with the cleaned datasets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from navloom.concurrency import map_concurrently
from navloom.operators.dedup import require_unique
from navloom.operators.frames import union_with_label
from navloom.scratch import releasing
from navloom.session import with_defaults
from navloom.sources.csv_files import check_cleaned, parse_cleaned_text
from navloom.sources.datasets import DATASETS, FUNDS, Tables
from navloom.sources.warehouse import Warehouse

# Repartitioning by month avoids small files but shuffles four times the on-disk size. Larger
# tables skip the shuffle, since each task has enough rows to write its own files.
MAX_SINGLE_PARTITION_ROWS = 2_000_000

# Each task sorts its whole input split. 64 MB of compressed CSV is 2-3 million transactions.
SORT_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "64m"}


@releasing()
def run(
    spark: SparkSession,
    cleaned_dir: str,
    warehouse_dir: str,
    database: str | None = None,
) -> DataFrame:
    """Load the warehouse and return each table's row count and distinct fund count.

    Existing tables are preserved if the load fails, e.g. on a missing dataset or a duplicate fund
    code. If ``database`` is given, the tables are also registered in that catalog database.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with with_defaults(spark, SORT_SPLIT_CONF):
        validated = map_concurrently(
            spark, partial(check_cleaned, spark, cleaned_dir), DATASETS
        )
        cleaned_tables = Tables(
            lambda dataset: parse_cleaned_text(validated[dataset].text, dataset)
        )
        require_unique(cleaned_tables.funds, "amfi_code", FUNDS.table)
        large_datasets = [
            dataset
            for dataset in DATASETS
            if validated[dataset].n_rows > MAX_SINGLE_PARTITION_ROWS
        ]
        warehouse.load(cleaned_tables, unshuffled=large_datasets)
    if database:
        warehouse.register(database)
    loaded_tables = warehouse.tables().star_schema()
    return union_with_label(
        {name: _count_rows_and_funds(df) for name, df in loaded_tables.items()},
        "table_name",
    )


def _count_rows_and_funds(df: DataFrame) -> DataFrame:
    has_fund_code = "amfi_code" in df.columns
    n_funds = count_distinct("amfi_code") if has_fund_code else lit(None).cast("bigint")
    return df.agg(count("*").alias("n_rows"), n_funds.alias("n_funds"))
