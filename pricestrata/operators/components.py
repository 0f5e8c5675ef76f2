"""Connected components by alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest path, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pricestrata.operators.joins import join_group_aggregates
from pricestrata.session import ScratchTables, materialize


def find_component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the minimum node of its component. Root nodes are omitted."""
    edges = df.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    with ScratchTables(df.sparkSession) as scratch:
        edges = scratch.table(edges.filter(col("child") != col("parent")).distinct())
        while not _has_converged(edges):
            edges = scratch.table(_small_star(_large_star(edges)))
        return materialize(
            edges.select(col("child").alias("node"), col("parent").alias("root")),
            "roots",
        )


def _min_parents(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("child").alias(node_col)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent, if it has one."""
    joined = join_group_aggregates(
        edges, _min_parents(edges, "parent"), ["parent"], "left"
    )
    return joined.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent and attach its other parents to that minimum."""
    joined = join_group_aggregates(edges, _min_parents(edges, "child"), ["child"])
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    return joined.select(child.alias("child"), col("least").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, which connects it to its root."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
