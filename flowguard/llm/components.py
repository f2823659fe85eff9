"""Connected components of a graph too large for one machine.

Large-star and small-star steps alternate until every node points at the
smallest node of its component.  Each step takes one minimum per node, which
combines before the shuffle, and one join.  The minima are stored first: Spark
can split the join where a node has very many neighbours only if both sides are
shuffled right before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that can be reached) for
    every node but the smallest of each component.

    ``edges`` has the long columns ``a`` and ``b`` in either order; repeated
    edges and loops do no harm.
    """
    edges = stored(tidy(edges), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = now
        edges = stored(small_star(large_star(edges)), "edges")


def tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges with ``a`` below ``b``."""
    return (edges.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    smallest = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")), "smallest-neighbours")
    return tidy(edges.join(smallest, F.col("a") == F.col("node"))
                .select(F.least("least", "a").alias("a"), "b"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = stored(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least")), "smallest-neighbours")
    joined = edges.join(smallest, F.col("b") == F.col("node"))
    return tidy(joined.select(F.col("least").alias("a"),
                              F.explode(F.array("a", "b")).alias("b")))
