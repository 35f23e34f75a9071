"""The model dependency graph: edges, reachability, build levels and cycles.

Edges run from a model to each model it depends on (X → Y when X's ``depends_on`` lists Y's
``unique_id``). Graph algorithms run as iterated DataFrame joins, one breadth-first step per
iteration; every iteration is checkpointed to the shared checkpoint folder so plans stay small
and a lost executor recomputes from the last step only. A model that very many others depend on
makes one join key hot; adaptive execution splits such skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwright.session import reliable_checkpoint


def model_edges(nodes: DataFrame) -> DataFrame:
    """Distinct edges (src, dst) between existing nodes; sources and unknown entries dropped."""
    deps = nodes.select(F.col("node_id").alias("src"), F.explode("depends_on").alias("dep")).distinct()
    ids = nodes.select(F.col("unique_id").alias("dep"), F.col("node_id").alias("dst"))
    return deps.join(ids, "dep").select("src", "dst").distinct()


def source_references(nodes: DataFrame) -> DataFrame:
    """Distinct (node_id, source_ref) for depends_on entries beginning 'source.'."""
    deps = nodes.select("node_id", F.explode("depends_on").alias("source_ref"))
    return deps.filter(F.col("source_ref").startswith("source.")).distinct()


def reachability(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """All pairs (src, dst) with dst reachable from src by one or more edges, and the length
    ``steps`` of the shortest path. Pairs are found level by level (semi-naive evaluation): each
    iteration extends only the pairs found in the previous one and keeps those not seen before,
    so each pair is produced at its shortest distance."""
    step_edges = reliable_checkpoint(edges.select(F.col("src").alias("mid"), F.col("dst").alias("next")))
    frontier = reliable_checkpoint(edges.select("src", "dst", F.lit(1).alias("steps")))
    found = [frontier]
    steps = 1
    while max_steps is None or steps < max_steps:
        steps += 1
        extended = frontier.join(step_edges, frontier["dst"] == step_edges["mid"]).select(
            frontier["src"], F.col("next").alias("dst")
        ).distinct()
        # every earlier level is its own checkpoint, so their union stays a flat plan
        seen = _union(found).select("src", "dst")
        fresh = reliable_checkpoint(extended.join(seen, ["src", "dst"], "left_anti").withColumn("steps", F.lit(steps)))
        if fresh.isEmpty():
            break
        found.append(fresh)
        frontier = fresh
    return _union(found)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def build_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``level`` per node: 0 without dependencies, else 1 + the largest level among them; null
    for nodes on a cycle or depending on one.

    Levels are assigned in rounds (Kahn's algorithm, one round per level): a node gets level k
    in the round in which its last dependency got level k - 1. Each round only visits the edges
    into the nodes assigned in the previous round and updates a shrinking table of pending
    nodes with their count of satisfied dependencies, checkpointed once per round. Nodes still
    pending when a round assigns nothing are on or behind a cycle.
    """
    edges = reliable_checkpoint(edges)
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    ids = reliable_checkpoint(nodes.select("node_id"))
    fresh = reliable_checkpoint(
        ids.join(degree, ids["node_id"] == degree["src"], "left_anti").select("node_id", F.lit(0).alias("level"))
    )
    pending = degree.select("src", "deg", F.lit(0).cast("long").alias("done"))
    assigned = [fresh]
    level = 0
    while True:
        level += 1
        hits = edges.join(fresh.select(F.col("node_id").alias("dst")), "dst").groupBy("src").agg(
            F.count(F.lit(1)).alias("hits")
        )
        pending = reliable_checkpoint(
            pending.join(hits, "src", "left")
            .select("src", "deg", (F.col("done") + F.coalesce("hits", F.lit(0))).alias("done"))
        )
        fresh = pending.filter(F.col("done") == F.col("deg")).select(
            F.col("src").alias("node_id"), F.lit(level).alias("level")
        )
        if fresh.isEmpty():
            break
        assigned.append(fresh)
        pending = pending.filter(F.col("done") < F.col("deg"))
    levels = _union(assigned)
    return ids.join(levels, "node_id", "left").select("node_id", F.col("level").cast("int"))


def nearest_steps(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """(node_id, steps): the nodes that reach one of ``targets`` (node_id), and the fewest edges to it.

    One search goes from all targets at once against the edges, and each node is settled in the round
    that first finds it, so the work grows with the edges and not with pairs of nodes. Cycles do no harm.
    """
    back = reliable_checkpoint(edges.select("src", F.col("dst").alias("node_id")))
    frontier = reliable_checkpoint(targets.select("node_id").distinct().withColumn("steps", F.lit(0)))
    settled = [frontier]
    while not frontier.isEmpty():
        found = frontier.join(back, "node_id").select(F.col("src").alias("node_id")).distinct()
        frontier = reliable_checkpoint(found.join(_union(settled).select("node_id"), "node_id", "left_anti").withColumn(
            "steps", F.lit(len(settled))))
        settled.append(frontier)
    return _union(settled)


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node_id, total, via): the greatest sum of ``weight`` over a path of dependencies that ends in the node.

    ``nodes`` has one row per node_id with its weight. ``via`` is the dependency with the greatest total
    (the smallest node_id of equals), null without any. Both are null for nodes on a cycle or behind one.

    A node is finished in the round in which its last dependency was. Until then it keeps the best
    dependency so far and the number of those still open, so each edge is followed once.
    """
    edges = reliable_checkpoint(edges)
    waiting = nodes.join(edges.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("open")), "node_id", "left")
    waiting = reliable_checkpoint(waiting.select(
        "node_id", "weight", F.coalesce("open", F.lit(0)).alias("open"), F.lit(None).cast("long").alias("longest"),
        F.lit(None).cast(nodes.schema["node_id"].dataType).alias("via")))
    finished = []
    while True:
        done = waiting.filter("open = 0").select("node_id", (F.col("weight") + F.coalesce("longest", F.lit(0))).alias("total"), "via")
        if done.isEmpty():
            break
        finished.append(done)
        # of the greatest total the smallest id: negated totals order both the same way
        offer = F.min(F.struct((-F.col("total")).alias("rest"), F.col("dst").alias("via"))).alias("offer")
        offers = edges.join(done.select(F.col("node_id").alias("dst"), "total"), "dst").groupBy(
            F.col("src").alias("node_id")).agg(offer, F.count(F.lit(1)).alias("closed"))
        held = F.when(F.col("longest").isNotNull(), F.struct((-F.col("longest")).alias("rest"), "via"))
        waiting = reliable_checkpoint(waiting.filter("open > 0").join(offers, "node_id", "left").withColumn(
            "best", F.least(held, F.col("offer"))).select(
            "node_id", "weight", (F.col("open") - F.coalesce("closed", F.lit(0))).alias("open"),
            (-F.col("best.rest")).alias("longest"), F.col("best.via").alias("via")))
    totals = _union(finished) if finished else done
    return nodes.select("node_id").join(totals, "node_id", "left")


def cycle_groups(reach: DataFrame) -> DataFrame:
    """Nodes on a cycle and the size of their group of mutually reachable nodes (self included)."""
    on_cycle = reach.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node_id"))
    cyc = reach.join(on_cycle.withColumnRenamed("node_id", "src"), "src", "left_semi")
    back = reach.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = cyc.select("src", "dst").join(back, ["src", "dst"], "left_semi")
    return mutual.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("group_size"))


def downstream(nodes: DataFrame, edges: DataFrame, reach: DataFrame) -> DataFrame:
    """Per node: direct dependents, and all other nodes that reach it."""
    direct = edges.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("direct"))
    total = reach.filter(F.col("src") != F.col("dst")).groupBy(F.col("dst").alias("node_id")).agg(
        F.count(F.lit(1)).alias("total")
    )
    out = nodes.select("node_id").join(direct, "node_id", "left").join(total, "node_id", "left")
    return out.select("node_id", F.coalesce("direct", F.lit(0)).alias("direct"),
                      F.coalesce("total", F.lit(0)).alias("total"))


def source_usage(refs: DataFrame, reach: DataFrame) -> DataFrame:
    """Per source reference: nodes reading it directly, and all nodes that read it or reach one."""
    direct = refs.groupBy("source_ref").agg(F.count(F.lit(1)).alias("direct"))
    via = reach.select(F.col("src").alias("reader"), F.col("dst").alias("node_id")).join(refs, "node_id").select(
        "source_ref", "reader"
    )
    readers = refs.select("source_ref", F.col("node_id").alias("reader")).unionByName(via).distinct()
    total = readers.groupBy("source_ref").agg(F.count(F.lit(1)).alias("total"))
    return direct.join(total, "source_ref").select("source_ref", "direct", "total")
