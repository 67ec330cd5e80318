"""Connected components of a graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the least in the node's neighbourhood."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return (down.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of `edges` (u long, v long).

    The component is its least node.  Rounds go on until the edges no longer change;
    their number grows with the logarithm of the longest chain.  Nodes in no edge, and
    edges with a null end, have no row.
    """
    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(edges.select("u", "v").distinct(), "edges")
    now = edges.where("u <> v")
    nodes = edges.selectExpr("u AS node").union(edges.selectExpr("v")).where("node IS NOT NULL").distinct()
    before, after = None, fingerprint(now)
    while before != after:
        now = stored(_small_star(_large_star(now)), "components")
        before, after = after, fingerprint(now)
    found = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
