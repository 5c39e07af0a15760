"""Row numbering for groups of any size, avoiding a window function's single task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from navloom.operators.ranking import number_rows
from navloom.scratch import materialize


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group.

    ``order_by`` must be a unique sort key that keeps each group's rows contiguous. Range
    partitioning on it spreads even a very large group over many tasks. The sorted rows are
    materialized so that a retried task cannot number them differently.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "block": spark_partition_id(),
        "row_id": monotonically_increasing_id(),
    }
    numbered = number_rows(
        materialize(sorted_df.withColumns(position_cols)), [group_col], output_col
    )
    return numbered.select(*df.columns, (col(output_col) - 1).alias(output_col))
