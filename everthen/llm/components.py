"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    edges: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `(node, root)` rows mapping each node to the minimum node of its component. Roots are omitted.

    Edges are directed from the larger node to the smaller. Each iteration reconnects a node's other targets to its
    minimum neighbour, then replaces every edge's target with that target's minimum neighbour (pointer jumping).
    This halves path lengths, and converges when every component is a star. A high-degree node costs only one
    pre-aggregated row and a skewed join that Spark can split.

    Args:
        edges: `node` and `other`.
        persist: writes a DataFrame to shared storage and returns it, truncating the lineage between iterations.
    """
    edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        min_neighbours = persist(
            edges.groupBy("node").agg(F.min("other").alias("root"))
        )
        reconnected = edges.join(min_neighbours, "node").selectExpr(
            "if(other = root, node, other) AS node",
            "root AS other",
            "other <> root AS moved",
        )
        compressed = reconnected.join(
            min_neighbours.toDF("other", "onward"), "other", "left"
        ).selectExpr(
            "node",
            "coalesce(onward, other) AS other",
            "moved OR onward IS NOT NULL AS moved",
        )
        edges = persist(
            compressed.groupBy("node", "other").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return min_neighbours
        edges = edges.drop("moved")
