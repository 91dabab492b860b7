"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.texts import discard, stored


def _renamed(edges: DataFrame, names: DataFrame) -> DataFrame:
    """The edges between groups, given each node's group (old, new); nodes without one stay."""
    for end, other in (("a", "b"), ("b", "a")):
        edges = (edges.join(names, F.col(end) == F.col("old"), "left")
                 .select(F.coalesce("new", end).alias(end), other))
    return stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def connected_components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node of an edge table (a, b) of longs.

    ``known`` may hold components found from other edges, which these edges then join. A component's
    number is one of its nodes, not always the smallest. In each round every node joins the neighbour
    (or itself) that comes first in some order, and links inside merged groups disappear. The first
    order is that of the numbers, which settles stars around their smallest node at once. Later ones
    are random and shrink chains and stars alike, so rounds grow with the logarithm of the number of
    nodes. Each round is written to the shared folder, which keeps plans short and survives lost
    executors.
    """
    edges = edges.where("a <> b").select("a", "b")
    found = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    if known is None:
        edges = stored(edges.distinct())
    else:
        found = known.union(found.join(known, "node", "left_anti"))
        edges = _renamed(edges, known.toDF("old", "new"))
    salt = 0
    while not edges.isEmpty():
        order = lambda c: F.xxhash64(c, F.lit(salt)) if salt else F.col(c)
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(order("b").alias("o"), F.col("b").alias("n"))).alias("m"))
        own = F.struct(order("a").alias("o"), F.col("a").alias("n"))
        joined = stored(first.select(F.col("a").alias("old"), F.least("m", own)["n"].alias("new")))
        earlier = found, edges, joined
        found = stored(found.join(joined, F.col("component") == F.col("old"), "left")
                       .select("node", F.coalesce("new", "component").alias("component")))
        edges = _renamed(edges, joined)
        discard(*earlier)
        salt += 1
    return found if salt else stored(found)
