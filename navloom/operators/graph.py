"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from navloom.operators.joins import lookup
from navloom.scratch import materialize

# Initial steps that use min-label propagation. This is enough to collapse stars and dense
# clusters, the most common shapes.
_MIN_LABEL_STEPS = 3


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component.

    ``edges`` has two columns of node ids. In each step, every node takes the lowest-ranked of
    itself and its neighbours as its leader, and the edges are contracted accordingly. After the
    initial steps, nodes are ranked by a hash seeded with the step number, so the graph shrinks by a
    constant factor whatever its shape, and even a long path takes a logarithmic number of steps.
    """
    labelled = nodes.withColumn("component", col(node_col))
    edges = materialize(_normalise_edges(edges.toDF("source", "target")))
    step = 0
    while not edges.isEmpty():
        step += 1
        leaders = materialize(_select_leaders(edges, step))
        labelled = _relabel_with_leaders(labelled, "component", leaders)
        contracted = _relabel_with_leaders(
            _relabel_with_leaders(edges, "source", leaders), "target", leaders
        )
        edges = materialize(_normalise_edges(contracted))
    return labelled


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    without_self_loops = edges.filter(col("source") != col("target"))
    return (
        without_self_loops.select(least(*endpoints), greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    def rank_key(endpoint: str) -> Column:
        rank = lit(0) if step <= _MIN_LABEL_STEPS else xxhash64(lit(step), endpoint)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    source = rank_key("source")
    target = rank_key("target")
    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(source, target).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("_leader"))


def _relabel_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = lookup(df, leaders.withColumnRenamed("node", column), [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
