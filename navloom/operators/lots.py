"""FIFO lot matching using window functions, with no loop and no join of sales to lots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lag,
    last,
    least,
    lit,
    struct,
    when,
)


def match_lots_fifo(daily_trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the days with a sale, adding the units ``matched`` to purchases and their ``cost``.

    ``daily_trades`` has one row per holding and ``date``, with the units ``bought`` and ``sold``
    and their ``price``. A sale consumes the oldest units first and is capped at the units held.

    Each lot and sale ends at a position in the holding's cumulative purchased units. A sale's cost
    is the cumulative cost at its end position minus that at the previous sale's end position.
    """
    holding_window = Window.partitionBy(*keys)
    date_window = holding_window.orderBy("date")
    position = col("position")
    is_lot = col("is_lot")
    with_sales = daily_trades.withColumn(
        "has_sales", F.max("sold").over(holding_window) > 0
    ).filter("has_sales")

    # In descending position order, the last lot seen before a sale is the lot in which it ends.
    position_desc_window = holding_window.orderBy(position.desc(), is_lot.desc())
    lot_end = when(is_lot, struct(position, "price", "all_paid"))
    sales = (
        _cumulative_end_positions(with_sales, date_window)
        .withColumn("lot", last(lot_end, ignorenulls=True).over(position_desc_window))
        .filter(~is_lot)
    )
    remaining_lot_cost = (col("lot.position") - position) * col("lot.price")
    cumulative_cost = coalesce(col("lot.all_paid") - remaining_lot_cost, lit(0.0))
    return sales.select(
        *daily_trades.columns,
        (position - lag(position, default=0.0).over(date_window)).alias("matched"),
        (cumulative_cost - lag(cumulative_cost, default=0.0).over(date_window)).alias(
            "cost"
        ),
    )


def _cumulative_end_positions(
    daily_trades: DataFrame, date_window: WindowSpec
) -> DataFrame:
    """Return one row per lot and per sale, with its end ``position`` in cumulative units."""
    cumulative_bought = col("all_bought")
    cumulative_sold = col("all_sold")
    running_totals = daily_trades.withColumns(
        {
            "all_bought": F.sum("bought").over(date_window),
            "all_sold": F.sum("sold").over(date_window),
            "all_paid": F.sum(col("bought") * col("price")).over(date_window),
        }
    )
    # Units sold in excess of the holding are written off rather than matched to later purchases.
    oversold = F.max(greatest(cumulative_sold - cumulative_bought, lit(0.0))).over(
        date_window
    )
    end_positions = create_map(
        lit(True), cumulative_bought, lit(False), col("sale_end")
    )
    return (
        running_totals.withColumn(
            "sale_end", least(cumulative_sold - oversold, cumulative_bought)
        )
        .select("*", explode(end_positions).alias("is_lot", "position"))
        .filter(when(col("is_lot"), col("bought")).otherwise(col("sold")) > 0)
    )
