"""Shared streaming job runner: a checkpointed query that writes its updated rows to a store."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from navloom.scratch import materialize, releasing
from navloom.session import with_defaults
from navloom.sources.parquet import read_fund_codes
from navloom.sources.store import Store

FILES_PER_BATCH = 1000

# Use RocksDB, because state without a watermark outgrows Spark's default on-heap state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so another must not unset the defaults meanwhile.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ID (``number``), its new or updated ``rows``, and the fund list."""

    number: int
    rows: DataFrame
    funds: DataFrame


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains tables in a store.

    Attributes:
        source: Opens the input stream at a path, with a limit on files per micro-batch.
        write: Writes one micro-batch to the store. Must be idempotent.
        result: Reads the job's current result from the store.
        query: Builds the stateful query from the stream and the fund list. If omitted, the job is
            stateless and each micro-batch contains only the newly arrived rows.
    """

    source: Callable[[SparkSession, str, int], DataFrame]
    write: Callable[[Store, MicroBatch], None]
    result: Callable[[Store], DataFrame]
    query: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def start(
        self,
        stream: DataFrame,
        funds: DataFrame,
        store: Store,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the job. It triggers every ``interval`` if set, or else stops once caught up.

        The checkpoint is saved inside the store, so the two are kept or moved together. On restart,
        Spark replays an interrupted micro-batch from the preceding state.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with releasing():
                # A stateful operator must run exactly once and in full, however its output is used.
                updates_df = (
                    materialize(batch_df, store.spark) if self.query else batch_df
                )
                self.write(store, MicroBatch(batch_id, updates_df, funds))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        output_df = self.query(stream, funds) if self.query else stream
        writer = output_df.writeStream.outputMode("update").trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{store.location}/_checkpoint")
        with _start_lock, with_defaults(stream.sparkSession, STATE_SETTINGS):
            return writer.foreachBatch(process_batch).start()

    def run(
        self,
        spark: SparkSession,
        source_path: str,
        funds_path: str,
        store_dir: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Process the files that are new since the last run, and return the stored result."""
        store = Store(spark, store_dir)
        stream = self.source(spark, source_path, files_per_batch)
        funds = read_fund_codes(spark, funds_path)
        self.start(stream, funds, store, interval).awaitTermination()
        return self.result(store)
