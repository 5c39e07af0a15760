"""Storage for incremental jobs, as plain partitioned Parquet tables that any reader can open.

Every write replaces whole partitions using dynamic partition overwrite and is idempotent, so a job
recovers from a failure by replaying its last delivery.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from navloom.functions.dates import month_start
from navloom.operators.screening import split_by_bloom_filter
from navloom.scratch import materialize
from navloom.sources import files
from navloom.sources.datasets import to_ddl
from navloom.sources.partitions import PARTITION_COLUMN, Partitioning

DELIVERY_COLUMN = "delivery"

# Number of hash buckets for tables that are looked up by key.
KEY_BUCKETS = 32


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a table in a store.

    Attributes:
        name: Name of the table's directory.
        columns: Mapping of column names to types. A ``delivery`` column is also used as a
            partition column, so each delivery overwrites only its own partitions.
        partitioning: Month or hash bucket partitioning, if any.
    """

    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None

    @property
    def partition_columns(self) -> list[str]:
        """The columns that the table is partitioned by."""
        return [PARTITION_COLUMN] * bool(self.partitioning) + [DELIVERY_COLUMN] * (
            DELIVERY_COLUMN in self.columns
        )


@dataclass(frozen=True)
class Store:
    """A directory of tables. Only one process may write to it at a time."""

    spark: SparkSession
    location: str

    def read(self, table: Table, partition_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally filtering on its partition columns."""
        schema = to_ddl(
            {**table.columns, **dict.fromkeys(table.partition_columns, "string")}
        )
        paths = [self._path(table)] if self._exists(table) else []
        df = self.spark.read.schema(schema).parquet(*paths)
        return (df if partition_filter is None else df.filter(partition_filter)).select(
            *table.columns
        )

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` belong to."""
        return self.read(table, _partition_filter(table, df))

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        partition_cols = table.partition_columns
        df = df.select(*table.columns)
        if table.partitioning:
            rebalanced_df = df.withColumn(
                PARTITION_COLUMN, table.partitioning.label()
            ).hint("rebalance", PARTITION_COLUMN)
            df = rebalanced_df.sortWithinPartitions(
                *partition_cols, table.partitioning.column
            )
        writer = df.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path(table), mode="overwrite")

    def admit(
        self,
        table: Table,
        delivery_id: str,
        df: DataFrame,
        deduplicate: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Write a delivery's rows, using ``deduplicate`` to drop those stored by other deliveries.

        Returns all rows in the affected month partitions. ``is_new`` is true unless a row's
        delivery has been applied, so rows left by an interrupted delivery are processed too.
        """
        delivery_col = col(DELIVERY_COLUMN)
        partition_filter = lit(True)
        if self._exists(table):
            df = materialize(df)
            partition_filter = _partition_filter(table, df)
            df = deduplicate(
                df, self.read(table, partition_filter & (delivery_col != delivery_id))
            )
        self.overwrite(table, df.withColumn(DELIVERY_COLUMN, lit(delivery_id)))
        return self.read(table, partition_filter).withColumn(
            "is_new", ~delivery_col.isin(self.applied())
        )

    def upsert(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df``, replacing all stored rows that match on ``key_cols``.

        The key must determine the partition. Merged partitions are staged first, so a failure
        during the overwrite cannot lose existing rows.
        """
        self.recover(table)
        if not self._exists(table):
            self.overwrite(table, df)
            return
        updates_df = materialize(df.select(*table.columns))
        join_condition = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in key_cols
        ]
        key_hash = _key_locality_hash(table, key_cols)
        candidates_df, unmatched_df = split_by_bloom_filter(
            self.read_near(table, updates_df),
            key_hash,
            updates_df.select(key_hash.alias("hash")),
        )
        retained_df = candidates_df.alias("old").join(
            updates_df.alias("new"), join_condition, "left_anti"
        )
        merged_df = unmatched_df.unionByName(retained_df).unionByName(updates_df)
        merged_df.write.parquet(self._staged(table), mode="overwrite")
        files.write_marker(self.spark, f"{self._staged(table)}.state", "pending")
        self.recover(table)

    def recover(self, table: Table) -> None:
        """Commit any pending staged partitions to the table."""
        staging_path = self._staged(table)
        if files.read_marker(self.spark, f"{staging_path}.state"):
            self.overwrite(
                table,
                self.spark.read.schema(to_ddl(table.columns)).parquet(staging_path),
            )
            files.write_marker(self.spark, f"{staging_path}.state")

    def applied(self) -> list[str]:
        """Return the IDs of all fully applied deliveries."""
        return files.list_names(self.spark, f"{self.location}/_applied")

    def apply(self, name: str, update: Callable[[str], None]) -> bool:
        """Call ``update`` with the delivery's ID and mark it applied. Skip if already applied."""
        delivery_id = hashlib.sha256(name.encode()).hexdigest()[:32]
        if delivery_id in self.applied():
            return False
        update(delivery_id)
        files.write_marker(self.spark, f"{self.location}/_applied/{delivery_id}", name)
        return True

    def _path(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _staged(self, table: Table) -> str:
        return f"{self.location}/_staged/{table.name}"

    def _exists(self, table: Table) -> bool:
        return any(
            "=" in name for name in files.list_names(self.spark, self._path(table))
        )


def _key_locality_hash(table: Table, key_cols: Sequence[str]) -> Column:
    """Hash the key, truncating any partition date to its month to keep hash cardinality low."""
    key_exprs = {name: col(name).cast(table.columns[name]) for name in key_cols}
    if not table.partitioning.n_buckets:
        key_exprs[table.partitioning.column] = month_start(table.partitioning.column)
    return xxhash64(*key_exprs.values())


def _partition_filter(table: Table, df: DataFrame) -> Column:
    return col(PARTITION_COLUMN).isin(table.partitioning.labels_of(df))
