"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest_neighbour(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the lowest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.filter("a > b")
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(lowest, "a")
    moved = joined.filter("b > a") if larger else joined.unionByName(lowest.withColumn("b", F.col("a")))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Component of each node of the edges (``a``, ``b``), both long: (``node``, ``component``).

    The component is its smallest node. Neighbourhoods are folded into stars, alternately over
    larger and smaller neighbours, until nothing moves; no node's edges have to fit in one task,
    and each round is checkpointed. Self-links and repeated edges do no harm, an edge with a null
    is left out, and nodes without an edge do not appear.
    """
    edges = edges.select("a", "b").filter("a != b").distinct().checkpoint()
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if summary == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = summary
        edges = _lowest_neighbour(_lowest_neighbour(edges, larger=True), larger=False).checkpoint()
