"""Top-k, globally and per group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy`` + ``limit`` plans as ``TakeOrderedAndProject``: every task
    keeps its own best ``k`` and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 64,
    salt_on: Column | None = None,
) -> DataFrame:
    """Rank rows within each group and keep ranks 1..k (``row_number``).

    A plain window partitioned by the group puts each group in one task.
    Here rows are first ranked inside (group, salt) buckets, where the salt
    is a hash of ``salt_on`` (by default the whole row), and only each
    bucket's best ``k`` go on to the final per-group ranking, so the final
    window sees at most ``k * salt_buckets`` rows per group.  The order must
    be total (end with a unique key) for the result to be deterministic.
    """
    salt_src = salt_on if salt_on is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt_src, F.lit(salt_buckets)))
    w_local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w_local)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


#: Buckets that keys are counted in first: few enough for every task.
COUNT_BUCKETS = 1 << 16


def frequent_keys(df: DataFrame, key: str, k: int, buckets: int = COUNT_BUCKETS) -> DataFrame:
    """The rows of ``df`` whose ``key`` can be among the ``k`` most frequent.

    Counting near-unique keys would shuffle almost every row.  Here tasks first
    count hash buckets, of which there are few.  The ``k``-th best count among
    the keys of the fullest buckets is a lower limit for the final one, and a key
    can only reach it in a bucket with at least as many rows.  All ``k`` winners
    are kept, ties included; how many others are depends on how far the frequent
    keys stand out.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")
    placed = df.select("*", bucket)
    fullness = placed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    spark = df.sparkSession
    fullness = spark.createDataFrame(fullness.collect(), fullness.schema)  # at most ``buckets`` rows
    fullest = F.broadcast(fullness.orderBy(F.col("_rows").desc(), "_bucket").limit(k).select("_bucket"))
    best = placed.join(fullest, "_bucket", "left_semi").groupBy(key).count().orderBy(F.col("count").desc()).limit(k).collect()
    limit = best[-1]["count"] if len(best) == k else 0
    return placed.join(F.broadcast(fullness.where(F.col("_rows") >= limit)), "_bucket", "left_semi").drop("_bucket")
