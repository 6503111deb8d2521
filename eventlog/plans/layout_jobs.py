"""Jobs that lay out the push table and maintain it.

Each job writes to a fresh folder under the shared checkpoint folder and
returns the written table read back, so callers see what was stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog import tables
from eventlog.operators.flatten import FLATTENERS
from eventlog.operators.typing import PUSH_COLUMNS, TYPED_PUSH_COLUMNS
from eventlog.plans.workload import RANGE_HI, RANGE_LO, time_range
from eventlog.session import work_path
from eventlog.sinks import layouts
from eventlog.sinks.changes import delete_rows
from eventlog.sinks.maintenance import analyze_table, column_statistics, compact_months

CHUNKED_COLUMNS = PUSH_COLUMNS + ["chunk_start"]


def monthly_table(spark: SparkSession, tables_dir: str, max_records_per_file: int = 0) -> str:
    """Write the push table partitioned by month; return its path."""
    path = f"{work_path(spark, 'monthly')}/pushes"
    layouts.write_monthly(tables.pushes(spark, tables_dir), path, max_records_per_file=max_records_per_file)
    return path


def write_monthly_partitioned_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The push table, one partition per month of created_at, read back."""
    schema = layouts.with_month(tables.pushes(spark, tables_dir)).schema
    return spark.read.schema(schema).parquet(monthly_table(spark, tables_dir)).select(*TYPED_PUSH_COLUMNS)


def write_time_chunked_pushes(spark: SparkSession, tables_dir: str, chunk_days: int = 7) -> DataFrame:
    """The push table in fixed chunks of ``chunk_days`` aligned to the epoch."""
    path = f"{work_path(spark, 'time_chunked')}/pushes"
    layouts.write_time_chunked(tables.pushes(spark, tables_dir), path, chunk_days * 24 * 3600)
    schema = tables.pushes(spark, tables_dir).schema.add("chunk_start", "timestamp")
    return spark.read.schema(schema).parquet(path).select(*CHUNKED_COLUMNS)


def write_clustered_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly push table with rows ordered by repo, actor and before hash."""
    path = f"{work_path(spark, 'clustered')}/pushes"
    pushes = layouts.with_month(tables.pushes(spark, tables_dir))
    layouts.write_clustered(pushes, path)
    return spark.read.schema(pushes.schema).parquet(path).select(*TYPED_PUSH_COLUMNS)


def write_skipping_layout_pushes(
    spark: SparkSession,
    tables_dir: str,
    layout: tuple[str, ...] = ("created_at",),
    lo: dt.datetime = RANGE_LO,
    hi: dt.datetime = RANGE_HI,
    actor_login: str | None = None,
    repo_name: str | None = None,
) -> DataFrame:
    """Store pushes ordered on ``layout`` in small blocks, then apply the
    filter (a created_at range by default; an actor or repo equality when
    given) to the stored table, which skips the blocks outside it."""
    path = f"{work_path(spark, 'skipping')}/pushes"
    layouts.write_skipping(tables.pushes(spark, tables_dir), path, list(layout))
    stored = spark.read.parquet(path)
    if actor_login is not None:
        stored = stored.where(F.col("actor_login") == actor_login)
    if repo_name is not None:
        stored = stored.where(F.col("repo_name") == repo_name)
    if actor_login is None and repo_name is None:
        stored = time_range(stored, lo, hi)
    return stored.select(*PUSH_COLUMNS)


def write_compressed_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """zstd Parquet, the two hash columns without dictionary, read back."""
    path = f"{work_path(spark, 'compressed')}/pushes"
    layouts.write_compressed(tables.pushes(spark, tables_dir), path)
    return spark.read.parquet(path).select(*PUSH_COLUMNS)


def compact_push_partitions(
    spark: SparkSession, tables_dir: str, months: list[int] | None = None, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Build the monthly table, then compact the chosen months (all by
    default) into sorted files of ``rows_per_file`` rows."""
    path = monthly_table(spark, tables_dir)
    return compact_months(spark, path, months, rows_per_file)


#: The account ``relay-build-bot``.
BUILD_BOT = 18200003


def delete_accounts(spark: SparkSession, table_path: str, actor_ids: Iterable[int]) -> DataFrame:
    """Erase all pushes of the accounts from a monthly push table; returns per
    month the rows before, deleted and after."""
    return delete_rows(spark, table_path, F.col("actor_id").isin(sorted(set(actor_ids))))


def delete_accounts_from_push_table(
    spark: SparkSession, tables_dir: str, actor_ids: Iterable[int] = (BUILD_BOT,)
) -> DataFrame:
    """Build the monthly table, then erase the accounts' pushes from it."""
    return delete_accounts(spark, monthly_table(spark, tables_dir), actor_ids)


def compute_push_table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-column statistics of the push table; the catalog
    gets an external table over its files with ``ANALYZE TABLE`` statistics for the planner."""
    pushes = tables.pushes(spark, tables_dir)
    analyze_table(spark, tables.table_path(tables_dir, tables.PUSHES), pushes.schema)
    return column_statistics(pushes)


def preview_monthly_tables(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """``n`` pushes of any months, each with its month; reads no more than it shows."""
    return layouts.with_month(tables.pushes(spark, tables_dir)).select(*TYPED_PUSH_COLUMNS).limit(n)


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Temp views for ad-hoc SQL: the four stored tables, ``push`` (the push
    table with its month) and the seven flat tables derived from the
    archives (computed only when a query reads them)."""
    from eventlog.plans.archive_jobs import events
    from eventlog.sinks.layouts import with_month

    names = []
    for name in (tables.EVENT_LINES, tables.CSV_LINES, tables.PUSHES, tables.ARCHIVE_LISTING):
        tables.read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        names.append(name)
    with_month(tables.pushes(spark, tables_dir)).createOrReplaceTempView("push")
    names.append("push")
    ev = events(spark, tables_dir)
    for table, fn in FLATTENERS.items():
        view = f"flat_{table}"
        fn(ev).createOrReplaceTempView(view)
        names.append(view)
    return names


DEFAULT_ADHOC_SQL = """
SELECT month, count(*) AS pushes, count(DISTINCT actor_id) AS actors
FROM push GROUP BY month ORDER BY month
"""


def run_sql(spark: SparkSession, tables_dir: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run a user's Spark SQL text (with optional named parameters) against
    the registered views."""
    register_views(spark, tables_dir)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def adhoc_sql_over_tables(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Ad-hoc SQL over the loaded tables (monthly pushes by default)."""
    return run_sql(spark, tables_dir, sql)
