"""The timed push workload: seven queries over the push table.

Each query takes any DataFrame with the push columns; when the table is the
month-partitioned layout (it has a ``month`` column) the time-range query
also adds the month bounds, so only the months in range are read.  The
``*_SQL`` constants state the same results in plain SQL over a ``pushes``
view (used as independent checks).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog import tables
from eventlog.functions.hashes import bytes_to_hex
from eventlog.functions.names import owner_equals, owner_first_slash, owner_last_slash
from eventlog.functions.times import month_key
from eventlog.operators.topk import top_k

DEFAULT_LOGIN = "relay-build-bot"
DEFAULT_OWNER = "ci-relay"
RANGE_LO = dt.datetime(2015, 6, 1, tzinfo=dt.timezone.utc)
RANGE_HI = dt.datetime(2015, 10, 1, tzinfo=dt.timezone.utc)
TOP_K = 5


def count_rows(pushes: DataFrame) -> DataFrame:
    return pushes.agg(F.count(F.lit(1)).alias("cnt"))


def count_by_actor(pushes: DataFrame, login: str = DEFAULT_LOGIN) -> DataFrame:
    """Equality filter on ``actor_login``; pushed into the Parquet scan."""
    return count_rows(pushes.where(F.col("actor_login") == F.lit(login)))


def count_by_owner(pushes: DataFrame, owner: str = DEFAULT_OWNER, first_slash: bool = False) -> DataFrame:
    """Owner cut from ``repo_name``, written as a prefix test that the scan
    can use (see :func:`eventlog.functions.names.owner_equals`)."""
    return count_rows(pushes.where(owner_equals(F.col("repo_name"), owner, first_slash)))


def hour_histogram(pushes: DataFrame, order_by: str = "hour") -> DataFrame:
    """Rows per UTC hour of day; empty hours absent.  Ordered by hour, or by
    ascending count (then hour) with ``order_by='count'``."""
    counts = pushes.groupBy(F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("cnt"))
    if order_by == "count":
        return counts.orderBy("cnt", "hour")
    return counts.orderBy("hour")


def top_repos(pushes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` repo names with most rows, ties by name ascending."""
    counts = pushes.groupBy("repo_name").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, [F.col("cnt").desc(), F.col("repo_name").asc()], k)


def time_range(pushes: DataFrame, lo: dt.datetime = RANGE_LO, hi: dt.datetime = RANGE_HI) -> DataFrame:
    """Half-open range ``lo <= created_at < hi``.

    On a month-partitioned table the matching month bounds are added too:
    Spark prunes partitions only on the partition column itself.
    """
    cond = (F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi))
    if "month" in pushes.columns:
        last = hi - dt.timedelta(microseconds=1)
        cond = cond & F.col("month").between(lo.year * 100 + lo.month, last.year * 100 + last.month)
    return pushes.where(cond)


def top_repos_in_range(
    pushes: DataFrame, lo: dt.datetime = RANGE_LO, hi: dt.datetime = RANGE_HI, k: int = TOP_K
) -> DataFrame:
    return top_repos(time_range(pushes, lo, hi), k)


def top_before(pushes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Most frequent ``before`` hashes.  The key stays 20 binary bytes through
    the shuffle; only the ``k`` winners are turned into hex text."""
    counts = pushes.groupBy("before").agg(F.count(F.lit(1)).alias("cnt"))
    best = top_k(counts, [F.col("cnt").desc(), F.col("before").asc()], k)
    return best.select(bytes_to_hex(F.col("before")).alias("before"), "cnt")


def owner_of(repo_name, first_slash: bool = False):
    return owner_first_slash(repo_name) if first_slash else owner_last_slash(repo_name)


def push_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the push table (the workload's 'count').

    Answered from the Parquet footers' row counts: the scan reads no rows.
    """
    path = tables.table_path(tables_dir, tables.PUSHES)
    return count_rows(tables.read_for_aggregate_pushdown(spark, path))


def push_count_by_actor(spark: SparkSession, tables_dir: str, login: str = DEFAULT_LOGIN) -> DataFrame:
    """Pushes by one login (the workload's 'filter')."""
    return count_by_actor(tables.pushes(spark, tables_dir), login)


def push_count_by_owner(
    spark: SparkSession, tables_dir: str, owner: str = DEFAULT_OWNER, first_slash: bool = False
) -> DataFrame:
    """Pushes to one owner's repositories (the workload's 'regexp')."""
    return count_by_owner(tables.pushes(spark, tables_dir), owner, first_slash)


def push_hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes per UTC hour of day (the workload's 'stat-small')."""
    return hour_histogram(tables.pushes(spark, tables_dir))


def top_repos_by_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five repo names with most pushes (the workload's 'stat')."""
    return top_repos(tables.pushes(spark, tables_dir))


def top_repos_in_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five repo names with most pushes in 2015-06-01..2015-10-01 ('stat-time-limit')."""
    return top_repos_in_range(tables.pushes(spark, tables_dir))


def top_before_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent 'before' hashes ('stat-large')."""
    return top_before(tables.pushes(spark, tables_dir))


def workload_queries(
    pushes: DataFrame, login: str = DEFAULT_LOGIN, owner: str = DEFAULT_OWNER, count_source: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The seven queries under their workload labels, as
    ``(group_key, cnt)`` frames.  ``count_source`` may be a footer-counting
    read of the same table for the 'count' query."""
    def ranked(df: DataFrame, key) -> DataFrame:
        return df.select(key.alias("group_key"), F.col("cnt"))

    return {
        "count": ranked(count_rows(count_source if count_source is not None else pushes), F.lit("")),
        "filter": ranked(count_by_actor(pushes, login), F.lit("")),
        "regexp": ranked(count_by_owner(pushes, owner), F.lit("")),
        "stat-small": ranked(hour_histogram(pushes), F.col("hour").cast("string")),
        "stat": ranked(top_repos(pushes), F.col("repo_name")),
        "stat-time-limit": ranked(top_repos_in_range(pushes), F.col("repo_name")),
        "stat-large": ranked(top_before(pushes), F.col("before")),
    }


def run_workload(
    pushes: DataFrame, runs: int = 3, login: str = DEFAULT_LOGIN, owner: str = DEFAULT_OWNER,
    count_source: DataFrame | None = None,
) -> tuple[DataFrame, list[tuple[str, int, float]]]:
    """Run each query ``runs`` times and time it; return the labelled results
    and ``(query, run, seconds)`` timings.

    Every result is at most 24 rows, so each run collects it (that is the
    timed work) and the labelled table is built from the last run's rows.
    """
    spark = pushes.sparkSession
    timings: list[tuple[str, int, float]] = []
    rows: list[tuple[str, int, str, int]] = []
    for label, df in workload_queries(pushes, login, owner, count_source).items():
        result = []
        for run in range(1, runs + 1):
            start = time.perf_counter()
            result = df.collect()
            timings.append((label, run, time.perf_counter() - start))
        rows.extend((label, pos, r["group_key"], r["cnt"]) for pos, r in enumerate(result, start=1))
    table = spark.createDataFrame(rows, "query string, position int, group_key string, cnt bigint")
    return table, timings


def push_benchmark_workload(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """The seven queries, each run three times, results under their labels.

    Run times are written beside the results, in a ``runs`` table in the
    job's folder under the shared checkpoint folder.
    """
    from eventlog.session import work_path

    footers = tables.read_for_aggregate_pushdown(spark, tables.table_path(tables_dir, tables.PUSHES))
    table, timings = run_workload(tables.pushes(spark, tables_dir), runs, count_source=footers)
    out = work_path(spark, "push_benchmark_workload")
    times = spark.createDataFrame(timings, "query string, run int, seconds double")
    table.write.mode("overwrite").parquet(f"{out}/results")
    times.write.mode("overwrite").parquet(f"{out}/runs")
    return spark.read.parquet(f"{out}/results")


PUSH_COUNT_SQL = "SELECT count(*)::BIGINT AS cnt FROM pushes"

PUSH_COUNT_BY_ACTOR_SQL = f"SELECT count(*)::BIGINT AS cnt FROM pushes WHERE actor_login = '{DEFAULT_LOGIN}'"

PUSH_COUNT_BY_OWNER_SQL = (
    "SELECT count(*)::BIGINT AS cnt FROM pushes "
    f"WHERE regexp_extract(repo_name, '(?s)^(.*)/', 1) = '{DEFAULT_OWNER}'"
)

PUSH_HOUR_HISTOGRAM_SQL = """
SELECT hour(timezone('UTC', created_at))::INT AS hour, count(*)::BIGINT AS cnt
FROM pushes GROUP BY 1 ORDER BY 1
"""

TOP_REPOS_BY_PUSHES_SQL = """
SELECT repo_name, count(*)::BIGINT AS cnt FROM pushes
GROUP BY repo_name ORDER BY cnt DESC, repo_name LIMIT 5
"""

TOP_REPOS_IN_TIME_RANGE_SQL = """
SELECT repo_name, count(*)::BIGINT AS cnt FROM pushes
WHERE created_at >= TIMESTAMPTZ '2015-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2015-10-01 00:00:00+00'
GROUP BY repo_name ORDER BY cnt DESC, repo_name LIMIT 5
"""

TOP_BEFORE_HASHES_SQL = """
SELECT lower(hex(before)) AS before, count(*)::BIGINT AS cnt FROM pushes
GROUP BY before ORDER BY cnt DESC, before LIMIT 5
"""
