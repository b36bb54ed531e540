"""Connected components of a graph held as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provkit.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``. Links are rewired in turn towards the
    smallest neighbour of each node, first from its larger neighbours and then from its
    smaller ones, until every component is a star. A node's links are never gathered in
    one row or task: both steps are a minimum per node and a join with it.
    Returns ``node, component`` for all nodes with a link.
    """
    edges = stored(_oriented(links), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large_star = _oriented(larger)
        low = large_star.groupBy("a").agg(F.min("b").alias("low"))
        smaller = large_star.join(low, "a")
        small_star = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b"))
        )
        rewired = stored(_oriented(small_star), "links")
        # Done when every link leads straight to a node that has no smaller neighbour.
        open_ends = rewired.select("b").distinct().join(rewired.select(F.col("a").alias("b")).distinct(), "b")
        several = rewired.groupBy("a").count().filter("count > 1")
        edges = rewired
        if open_ends.isEmpty() and several.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links that lead from the larger node ``a`` to the smaller node ``b``."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
