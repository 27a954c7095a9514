"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.operators.joins import join_materialized_dimension
from rowloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest node.

    ``edges`` has two columns and is undirected. In each iteration a node keeps only the edge to its
    smallest neighbor and redirects it to that neighbor's smallest neighbor; its other edges are
    reassigned to those smallest neighbors too. Path lengths halve, the edge count never grows, and
    at convergence every component is a star. Each iteration is materialized, and the lookup joins
    are salted to handle skew at the center of a large star.
    """
    edges = materialize(_orient_edges(edges, edges[0], edges[1], F.lit(True)), "edges")
    while not edges.filter("moved").isEmpty():
        min_neighbors = materialize(
            edges.groupBy("node").agg(F.min("root").alias("own")), "smallest"
        )
        joined = join_materialized_dimension(edges, min_neighbors, "node")
        joined = join_materialized_dimension(
            joined,
            min_neighbors.toDF("root", "onward"),
            "root",
            "left",
            keys_from=edges,
        )
        is_min_edge = F.col("root") == F.col("own")
        src = F.when(is_min_edge, F.col("node")).otherwise(F.col("own"))
        changed = ~is_min_edge | F.col("onward").isNotNull()
        edges = materialize(
            _orient_edges(joined, src, F.coalesce("onward", "root"), changed), "edges"
        )
    return edges.drop("moved")


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    edges = df.filter(src != dst).select(*endpoints, changed.alias("moved"))
    return edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
