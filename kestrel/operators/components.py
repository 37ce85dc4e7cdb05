"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.materialize import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_least(edges: DataFrame) -> DataFrame:
    """Each (a, b) with ``m``, the least of a and all its b."""
    least = edges.groupBy(F.col("a").alias("k")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return edges.join(least, F.col("a") == F.col("k")).drop("k")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the links (a, b); a component is named by its least node.

    Every round hangs the greater neighbours of each node on its least
    neighbour, and then the lesser ones, until only stars are left.  A round
    writes at most one row per link, and the number of rounds grows with the
    logarithm of a component's size.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        greater = _with_least(_both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Both steps keep links from greater to lesser nodes.
        lesser = _with_least(greater.distinct())
        links = materialize(lesser.select(F.col("b").alias("a"), F.col("m").alias("b"))
                                  .union(lesser.select("a", F.col("m").alias("b")))
                                  .where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(links.select("b", "b").distinct())
