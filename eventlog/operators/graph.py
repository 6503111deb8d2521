"""Iterative graph algorithms as DataFrame joins, one round per iteration.

Each round is a join and an aggregate over the edge list; the result of a
round is checkpointed into the shared checkpoint folder, which cuts the
lineage (plans would otherwise grow with every round) and lets a lost
executor recompute one round instead of all of them.  The number of rounds
depends on the graph's depth, not on its size; a hub node's many edges are
split across tasks by adaptive skew-join handling.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlog.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected connected components: ``(node, component, size)`` where
    ``component`` is the smallest node name of the component.

    Min-label propagation over both edge directions, with pointer jumping
    (a node adopts its label's label) so long chains collapse quickly; it
    ends when a round changes no label.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = cut_lineage(both)
    labels = cut_lineage(both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        proposals = both.join(labels.withColumnRenamed("node", "a"), "a").select(
            F.col("b").alias("node"), F.col("label")
        )
        merged = labels.unionByName(proposals).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        )
        labels = jumped
        if changed.limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def root_depths(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """For every node of a directed graph (self-edges ignored): the fewest
    edges from any root (node without incoming edge) and the smallest root
    at that distance; null for nodes no root reaches.

    Breadth-first search from all roots at once: each round extends the
    frontier by one edge and keeps, per newly reached node, the smallest
    root; nodes already reached are removed with an anti-join.  The search
    ends when a round reaches nothing new, however deep the graph is.
    """
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).where(F.col("s") != F.col("d")).distinct()
    e = cut_lineage(e)
    nodes = e.select(F.col("s").alias("node")).unionByName(e.select(F.col("d").alias("node"))).distinct()
    has_in = e.select(F.col("d").alias("node")).distinct()
    roots = nodes.join(has_in, "node", "left_anti")
    frontier = cut_lineage(roots.select("node", F.col("node").alias("root"), F.lit(0).alias("depth")))
    reached = frontier
    for depth in count(1):
        step = frontier.join(e, frontier["node"] == e["s"]).select(F.col("d").alias("node"), "root")
        step = step.join(reached.select("node"), "node", "left_anti")
        nxt = cut_lineage(step.groupBy("node").agg(F.min("root").alias("root")).withColumn("depth", F.lit(depth)))
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt)
        frontier = nxt
    return nodes.join(reached, "node", "left").select(
        "node", "root", F.col("depth").cast("int").alias("depth")
    )
