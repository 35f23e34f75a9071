"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwright.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` for every node of ``links`` (columns ``a``, ``b``).

    Nodes of one component share a root, which is one of them. Each round lets every node point to
    the neighbour (or itself) that comes first in a random order drawn anew per round, then merges
    along the pointers; a constant share of the nodes disappears per round, so chains need few
    rounds, and a node with many links is only ever aggregated, never gathered.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct())
    roots = None
    turn = 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("id"))
        hops = stored(
            both.groupBy("a").agg(F.min(order("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", order("a"))["id"].alias("root"))
        )
        ahead = hops.select(F.col("node").alias("at"), F.col("root").alias("next"))
        if roots is None:
            roots = hops
        else:
            moved = roots.join(ahead, roots["root"] == ahead["at"], "left")
            roots = stored(moved.select("node", F.coalesce("next", "root").alias("root")))
        for end in ("a", "b"):
            other = "b" if end == "a" else "a"
            edges = edges.join(ahead, edges[end] == ahead["at"]).select(F.col("next").alias(end), other)
        edges = stored(edges.where("a <> b").select("a", "b").distinct())
        if edges.isEmpty():
            return roots
        turn += 1
