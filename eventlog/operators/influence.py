"""Influence in a directed graph: attention from influential nodes weighs more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlog.session import cut_lineage

DAMPING = 0.85
TOLERANCE = 2e-4


def influence_scores(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(node, score, followers)`` for every node of ``edges (src, dst)``.

    A node passes ``damping`` of its score on in equal parts to the nodes it
    links to, or to all nodes if it links to none; the rest is spread evenly.
    Scores sum to 1.  Repeated edges count once, edges to oneself not at all.

    What is spread evenly reaches all nodes alike, so scores are proportional to
    the attention that starts as 1 at every node and travels along the edges only.
    Each round moves it one edge further, and it ends at nodes without links, so
    few rounds carry much.  Once no node receives more than ``tolerance`` in a
    round, all later rounds together change no score by more than that share of it.
    """
    edges = edges.select("src", "dst").where("src != dst").distinct()
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("links"))
    edges = cut_lineage(edges.join(degrees, "src"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    moving = cut_lineage(nodes.withColumn("attention", F.lit(1.0)))
    rounds = [moving]
    while True:
        parts = edges.join(moving, edges["src"] == moving["node"]).select(
            F.col("dst").alias("node"), (damping * F.col("attention") / F.col("links")).alias("attention"))
        moving = cut_lineage(parts.groupBy("node").agg(F.sum("attention").alias("attention")))
        most = moving.agg(F.max("attention")).first()[0]
        if most is None:
            break
        rounds.append(moving)
        if most <= tolerance:
            break
    scores = reduce(DataFrame.unionByName, rounds).groupBy("node").agg(F.sum("attention").alias("attention"))
    total = reduce(DataFrame.unionByName, rounds).agg(F.sum("attention")).first()[0]
    followers = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("followers"))
    return scores.join(followers, "node", "left").select(
        "node", (F.col("attention") / F.lit(total)).alias("score"), F.coalesce("followers", F.lit(0)).alias("followers"))
