"""The layout study: the timed queries over every stored layout of the push table."""

from __future__ import annotations

from collections.abc import Callable
from statistics import median

from pyspark.sql import DataFrame, SparkSession

from eventlog import tables
from eventlog.plans.workload import DEFAULT_LOGIN, DEFAULT_OWNER, run_workload
from eventlog.session import work_path
from eventlog.sinks import files, layouts

LAYOUTS: dict[str, Callable[[DataFrame, str], None]] = {
    "plain": lambda pushes, path: pushes.write.parquet(path),
    "monthly": layouts.write_monthly,
    "time_chunks": layouts.write_time_chunked,
    "clustered": layouts.write_clustered,
    "skipping": lambda pushes, path: layouts.write_skipping(pushes, path, ["created_at", "repo_name", "actor_login"]),
    "compressed": layouts.write_compressed,
}


def compare_layouts(
    pushes: DataFrame, root: str, runs: int = 3, login: str = DEFAULT_LOGIN, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Store ``pushes`` once per layout under ``root`` and run the timed queries
    on each.

    Returns a row for each layout and result row: ``layout``, ``query``,
    ``position``, ``group_key``, ``cnt``, ``seconds`` (the median of the query's
    runs on that layout) and ``stored_bytes``.  The seconds of every run are in
    the table ``root/runs``.
    """
    spark = pushes.sparkSession
    times, parts = [], []
    for layout, write in LAYOUTS.items():
        path = f"{root}/{layout}"
        write(pushes, path)
        footers = tables.read_for_aggregate_pushdown(spark, path)
        results, timings = run_workload(spark.read.parquet(path), runs, login, owner, count_source=footers)
        times += [(layout, *t) for t in timings]
        seconds = {query: median(s for q, _, s in timings if q == query) for query, _, _ in timings}
        size = files.stored_bytes(spark, path)
        parts += [(layout, *row, seconds[row["query"]], size) for row in results.collect()]  # at most 24 rows a query
    spark.createDataFrame(times, "layout string, query string, run int, seconds double").write.parquet(f"{root}/runs")
    return spark.createDataFrame(
        parts, "layout string, query string, position int, group_key string, cnt bigint, seconds double, stored_bytes bigint")


def compare_push_table_layouts(
    spark: SparkSession, tables_dir: str, login: str = DEFAULT_LOGIN, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Results, times and sizes of all layouts of the push table, side by side."""
    return compare_layouts(tables.pushes(spark, tables_dir), work_path(spark, "layout_study"), login=login, owner=owner)
