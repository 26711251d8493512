"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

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

from twofold.runtime.storage import ScratchSpace


def find_connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the undirected edge list ``(a, b)``.

    The root is the smallest id in the component. Each step computes a minimum with partial
    aggregation and joins it back, so no task has to hold all neighbours of a high-degree node.
    """
    directed = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = scratch.store(directed.filter("node > root"))
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("hangs").alias("hangs"), count("*").alias("n")
    )
    return degrees.filter("hangs = 1 AND n > 1").isEmpty()
