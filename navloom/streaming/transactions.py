"""Deduplicate streamed transactions, no matter how late the duplicates arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from navloom.analytics.cleaning import has_valid_amount, normalise_transactions
from navloom.operators.frames import columns_of_type


def deduplicate_transactions(stream: DataFrame, condition: Column) -> DataFrame:
    """Return distinct, normalised transactions that have a valid amount and match ``condition``.

    Streaming ``distinct`` does no partial aggregation before its shuffle, so each Arrow batch is
    deduplicated first. This prevents a heavily duplicated row from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    valid_df = normalise_transactions(stream.filter(has_valid_amount())).filter(
        condition
    )
    # Normalise -0.0 to 0.0, because the state store compares keys by their bytes.
    double_cols = columns_of_type(valid_df, DoubleType)
    normalised_df = valid_df.withColumns(
        {name: col(name) + 0.0 for name in double_cols}
    )
    return normalised_df.mapInArrow(
        deduplicate_batches, normalised_df.schema
    ).distinct()
