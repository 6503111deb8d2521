"""Fork networks: which repositories are linked by fork events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog.operators.graph import connected_components, root_depths
from eventlog.plans.archive_jobs import events


def fork_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per fork event: forked repo name -> new fork's full name
    (owner login + '/' + short name), exact text."""
    ev = events(spark, tables_dir).where(F.col("type") == "ForkEvent")
    name = F.try_variant_get(F.col("payload_v"), "$.forkee.name", "string")
    owner = F.try_variant_get(F.col("payload_v"), "$.forkee.owner.login", "string")
    return ev.where(name.isNotNull() & owner.isNotNull()).select(
        F.col("repo_name").alias("src"), F.concat(owner, F.lit("/"), name).alias("dst")
    ).distinct()


def fork_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected fork networks (direction ignored): repo, component (its
    smallest name) and component size."""
    cc = connected_components(fork_edges(spark, tables_dir))
    return cc.select(F.col("node").alias("repo"), "component", "size")


def fork_tree_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository of the fork graph: its nearest root and fork depth."""
    d = root_depths(fork_edges(spark, tables_dir))
    return d.select(F.col("node").alias("repo"), "root", "depth")
