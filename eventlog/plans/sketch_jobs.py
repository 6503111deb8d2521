"""Approximate answers over the push table, each in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog import tables
from eventlog.functions.times import month_key
from eventlog.operators import sketches
from eventlog.session import work_path


def approx_distinct_pushers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per month (sketch error under 1%, bound 5%)."""
    p = tables.pushes(spark, tables_dir)
    return p.groupBy(month_key(F.col("created_at")).alias("month")).agg(
        sketches.approx_distinct("actor_id", 0.01).alias("actors")
    )


def approx_distinct_before_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct 'before' hashes (sketch error under 0.5%, bound 2%)."""
    return tables.pushes(spark, tables_dir).agg(sketches.approx_distinct("before", 0.005).alias("distinct_before"))


def approx_heavy_hitter_repos(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Repo names holding at least 1% of push rows, with estimated shares."""
    return sketches.heavy_hitters(tables.pushes(spark, tables_dir), "repo_name", min_share)


def approx_push_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of push size per month."""
    p = tables.pushes(spark, tables_dir).where(F.col("size").isNotNull())
    q = p.groupBy(month_key(F.col("created_at")).alias("month")).agg(
        sketches.quantiles("size", [0.5, 0.9, 0.99]).alias("_q")
    )
    return q.select("month", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def sampled_push_counts_by_month(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Monthly push counts estimated from a random sample of rows.

    A hash of the row's file and its place there decides, so that a seed gives
    the same sample however the files are split, and copies of a row are kept
    independently."""
    p = tables.pushes(spark, tables_dir)
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    s = p.where(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))
    agg = s.groupBy(month_key(F.col("created_at")).alias("month")).agg(F.count(F.lit(1)).alias("sampled"))
    return agg.withColumn("estimate", (F.col("sampled") / F.lit(fraction)).cast("double"))


DEFAULT_QUERY_LOGINS = ["relay-build-bot", "Relay-Build-Bot", "relay-build-bot ", "nobody-at-all", ""]


def store_login_filter(pushes: DataFrame, path: str, false_positive_rate: float = 0.005) -> None:
    """Write a Bloom filter over all logins of ``pushes`` to ``path``."""
    spark, logins = pushes.sparkSession, pushes.select("actor_login").distinct()
    n = logins.agg(F.approx_count_distinct("actor_login")).first()[0]
    bits, hashes = sketches.bloom_parameters(int(n * 1.1) + 1, false_positive_rate)
    sketches.build_bloom(logins, "actor_login", bits, hashes).write.parquet(f"{path}/words")
    spark.createDataFrame([(bits, hashes)], "bits bigint, hashes int").write.parquet(f"{path}/size")


def look_up_logins(logins: DataFrame, path: str) -> DataFrame:
    """Whether each distinct ``login`` may have pushed, by the filter stored at ``path``."""
    spark = logins.sparkSession
    bits, hashes = spark.read.parquet(f"{path}/size").first()
    words = spark.read.schema("word bigint, bits bigint").parquet(f"{path}/words")
    return sketches.bloom_lookup(logins, "login", words, bits, hashes)


def actor_login_membership(
    spark: SparkSession, tables_dir: str, logins: list[str] | None = None, false_positive_rate: float = 0.005
) -> DataFrame:
    """Whether each query login ever pushed, from a stored filter (no false
    negatives; false positives near ``false_positive_rate``).

    With no list given, the queries are every login of the table plus
    variants that never occur (case, trailing space, a suffix).
    """
    pushes, path = tables.pushes(spark, tables_dir), work_path(spark, "actor_login_membership")
    store_login_filter(pushes, path, false_positive_rate)
    login = F.col("actor_login")
    queries = spark.createDataFrame([(x,) for x in (DEFAULT_QUERY_LOGINS if logins is None else logins)], "login string")
    if logins is None:
        variants = F.array(login, F.concat(login, F.lit("-absent")), F.upper(login), F.concat(login, F.lit(" ")))
        queries = queries.unionByName(pushes.select(login).distinct().select(F.explode(variants).alias("login")))
    return look_up_logins(queries, path)
