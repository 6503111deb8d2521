"""Sets with the most members in common, without comparing all pairs.

Two sets meet through each member they share, so a member of a million sets
alone would give half a trillion pairs.  Members are therefore treated by how many
sets hold them:

* Members of few sets are joined with themselves, and their pairs are counted.
* Members of many sets (there can only be few of these) are kept as a short list
  beside each set.  For pairs found already, the lists' common part is added.
  Pairs that share nothing else depend only on the two lists and the sets'
  sizes: of all sets with the same list, the smallest come first for everyone, so
  the best of each distinct list stand for all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlog.operators.topk import top_k_per_group
from eventlog.session import cut_lineage

#: A member of more sets than this is not joined with itself.
MANY_SETS = 1000


def _similarity(shared: str, size: str, other_size: str):
    return F.col(shared) / (F.col(size) + F.col(other_size) - F.col(shared))


def most_similar_sets(members: DataFrame, k: int, many: int = MANY_SETS) -> DataFrame:
    """For each set of ``members (item, member)``, the ``k`` other sets with the
    highest Jaccard similarity above 0: ``item``, ``rank``, ``other``, ``shared``
    and ``similarity``.  Ties go to more shared members, then the smaller item.
    The result is exact and does not depend on ``many``."""
    members = cut_lineage(members.select("item", "member").distinct())
    spread = members.groupBy("member").agg((F.count(F.lit(1)) > many).alias("common"))
    members = members.join(spread, "member")
    rare = members.where("NOT common").select("item", "member")
    sets = cut_lineage(members.groupBy("item").agg(
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list(F.when(F.col("common"), F.col("member")))).alias("common")))

    met = rare.join(rare.withColumnRenamed("item", "other"), "member").where("item < other")
    pairs = met.groupBy("item", "other").agg(F.count(F.lit(1)).alias("rare_shared"))
    pairs = pairs.join(sets, "item").join(
        sets.select(F.col("item").alias("other"), F.col("size").alias("other_size"), F.col("common").alias("other_common")),
        "other")
    pairs = pairs.select("item", "other", "size", "other_size", (
        F.col("rare_shared") + F.size(F.array_intersect("common", "other_common"))).alias("shared"))
    both_ways = pairs.unionByName(pairs.select(
        F.col("other").alias("item"), F.col("item").alias("other"), F.col("other_size").alias("size"),
        F.col("size").alias("other_size"), "shared"))

    found = both_ways.unionByName(_through_common_members(sets, k))
    # A pair found both ways has its full count in one of the two rows.
    found = found.groupBy("item", "other", "size", "other_size").agg(F.max("shared").alias("shared"))
    found = found.withColumn("similarity", _similarity("shared", "size", "other_size"))
    order = [F.col("similarity").desc(), F.col("shared").desc(), F.col("other").asc()]
    return top_k_per_group(found, ["item"], order, k, salt_on=F.xxhash64("other")).select(
        "item", "rank", "other", "shared", "similarity")


def _through_common_members(sets: DataFrame, k: int) -> DataFrame:
    """For each set, the best ``k`` others by common members alone.  Any pair that
    ranks before one of these by all its members does so here too or is found
    through a rare member."""
    holders = sets.where(F.size("common") > 0)
    smallest = top_k_per_group(holders, ["common"], [F.col("size").asc(), F.col("item").asc()], k + 1,
                               salt_on=F.xxhash64("item")).select(
        F.col("common").alias("other_common"), F.col("item").alias("other"), F.col("size").alias("other_size"))
    lists = holders.select("common").distinct()
    by_member = lists.select("common", F.explode("common").alias("member"))
    shared = by_member.join(by_member.withColumnRenamed("common", "other_common"), "member").groupBy(
        "common", "other_common").agg(F.count(F.lit(1)).alias("shared"))
    kinds = holders.select("common", "size").distinct()
    ranked = kinds.join(shared, "common").join(smallest, "other_common").withColumn(
        "similarity", _similarity("shared", "size", "other_size"))
    order = [F.col("similarity").desc(), F.col("shared").desc(), F.col("other").asc()]
    # One more than k, since a set also meets itself.
    best = top_k_per_group(ranked, ["common", "size"], order, k + 1, salt_on=F.xxhash64("other"))
    return holders.join(best.select("common", "size", "other", "other_size", "shared"), ["common", "size"]).where(
        "item != other").select("item", "other", "size", "other_size", "shared")
