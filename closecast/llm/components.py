"""Distributed connected components. The graph does not need to fit on a single machine."""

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

from closecast.llm.rows import broadcast_if_small
from closecast.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the same two columns and is undirected. Each iteration picks a node's smallest neighbour as its
    parent, points the node at its grandparent, and moves its other edges to the parents. Path lengths halve, so few
    iterations are needed. Each one is materialized, which truncates the lineage and lets adaptive query execution
    split joins that are skewed by a large component.
    """
    node, root = col("node"), col("root")

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        oriented = pairs.select(
            greatest(node, root).alias("node"), least(node, root).alias("root")
        )
        return materialize(oriented.filter(node != root).distinct())

    edges = normalize_edges(edges)
    while not _is_star_forest(edges):
        parents = broadcast_if_small(
            materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "parent_of_root"), "root", "left"
        )
        source = when(root == col("parent"), node).otherwise(col("parent"))
        edges = normalize_edges(
            joined.select(
                source.alias("node"), coalesce("parent_of_root", root).alias("root")
            )
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").count() == 0
