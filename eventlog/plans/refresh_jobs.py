"""Keep a push table current: load after load from hourly archives, or day by day
from re-sent files.

For :func:`refresh_pushes` a table folder holds ``pushes`` (partitioned by month), ``rejects`` and
``archives``, the ledger of loaded archives.  A load takes the archives that the
ledger doesn't name and writes them there last.  If it is cut off before that,
the next load takes the same archives again, which changes nothing twice: rows
are brought in by event id, and rejected rows are stored by the number of the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog import tables
from eventlog.functions.times import archive_hour
from eventlog.operators.flatten import flatten_pushes
from eventlog.operators.typing import PUSH_TEXT_COLUMNS, TYPED_PUSH_COLUMNS, type_pushes
from eventlog.plans.layout_jobs import monthly_table
from eventlog.plans.load_jobs import PUSH_SUFFIX, typed_push_lines
from eventlog.session import configure, work_path
from eventlog.sinks.changes import replace_partitions, upsert_by_id
from eventlog.sinks.files import exists
from eventlog.sources.archives import good_events, parse_event_lines
from eventlog.sources.flatcsv import select_files

REFRESHED_COLUMNS = [*TYPED_PUSH_COLUMNS, "archive"]
REFRESHED = ("id bigint, actor_id bigint, actor_login string, repo_id bigint, repo_name string, created_at timestamp, "
             "head binary, before binary, size bigint, distinct_size bigint, archive string, month int")
LEDGER = "archive string, load int"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/archives"
    return spark.read.schema(LEDGER).parquet(path) if exists(spark, path) else spark.createDataFrame([], LEDGER)


def typed_archive_pushes(lines: DataFrame) -> DataFrame:
    """The typed push rows of archive lines, with ``archive``, ``line`` and
    ``reject_column``, checked like those of flat files."""
    flat = flatten_pushes(good_events(parse_event_lines(lines)), ("line", "archive"))
    time = F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    text = [(time if c == "created_at" else F.col(c).cast("string")).alias(c) for c in PUSH_TEXT_COLUMNS]
    return type_pushes(flat.select(F.col("archive").alias("path"), "line", *text)).withColumnRenamed("path", "archive")


def refresh_pushes(lines: DataFrame, root: str) -> int:
    """Load the archives among ``lines`` (``archive``, ``line``) that the table
    folder ``root`` doesn't have yet, and return their number.

    Of several copies of an event, that from the earliest archive stands, then
    that with the smaller line, whichever load brings it.  Archives must be
    complete when they are first seen.
    """
    spark = configure(lines.sparkSession)
    ledger = _ledger(spark, root)
    load = (ledger.agg(F.max("load")).first()[0] or 0) + 1
    work = work_path(spark, "refresh_pushes")
    lines.select("archive").where("archive IS NOT NULL").distinct().join(ledger, "archive", "left_anti").coalesce(1).write.parquet(f"{work}/archives")
    fresh = spark.read.schema("archive string").parquet(f"{work}/archives")
    count = fresh.count()
    if not count:
        return 0
    # One row per hour of the calendar: small enough for every task.
    typed = typed_archive_pushes(lines.join(F.broadcast(fresh), "archive", "left_semi"))
    typed.withColumn("valid", F.col("reject_column").isNull()).write.partitionBy("valid").parquet(f"{work}/typed")
    typed = spark.read.schema(typed.schema.add("valid", "boolean")).parquet(f"{work}/typed")

    hour = archive_hour(F.col("archive"))
    best = typed.where("valid").groupBy("id").agg(F.min(F.struct(
        hour.isNull(), hour, "line", *[c for c in REFRESHED_COLUMNS if c != "id"])).alias("copy"))
    best.select("id", *[f"copy.{c}" for c in REFRESHED_COLUMNS if c != "id"]).write.parquet(f"{work}/best")
    upsert_by_id(spark.read.schema(REFRESHED).parquet(f"{work}/best"), f"{root}/pushes", F.struct(hour.isNull(), hour, "archive"), "month", work)
    typed.where("NOT valid").select("archive", "line", "reject_column").write.mode("overwrite").parquet(f"{root}/rejects/load={load}")
    # One file: the ledger has all archives of the load or none.
    fresh.coalesce(1).write.mode("overwrite").parquet(f"{root}/archives/load={load}")
    return count


def refreshed_pushes(spark: SparkSession, root: str) -> DataFrame:
    """The push table of a table folder (without rows before its first load)."""
    path = f"{root}/pushes"
    table = spark.read.schema(REFRESHED).parquet(path) if exists(spark, path) else spark.createDataFrame([], REFRESHED)
    return table.select(*REFRESHED_COLUMNS)


def reload_days(spark: SparkSession, table_path: str, lines: DataFrame, rejects: str) -> None:
    """Replace whole UTC days of the monthly push table at ``table_path`` with the
    push files ``lines`` (``path``, ``line``), so that events missing from a
    corrected file disappear.

    A day is replaced when its file, named by the text before the first '/' of
    its path, has a valid row of that day.  Rows of another day are rejected
    (``created_at``) like those that don't type; rejected rows go to the new
    table ``rejects`` with their path.  Only the months of replaced days are rewritten.
    """
    typed = typed_push_lines(lines.select("path", "line"))
    day = F.date_format("created_at", "yyyy-MM-dd")
    stray = F.col("reject_column").isNull() & (F.substring_index("path", "/", 1) != day)
    typed = typed.withColumn("reject_column", F.when(stray, F.lit("created_at")).otherwise(F.col("reject_column")))
    work = work_path(spark, "reload_days")
    typed.withColumn("valid", F.col("reject_column").isNull()).write.partitionBy("valid").parquet(f"{work}/typed")
    typed = spark.read.schema(typed.schema.add("valid", "boolean")).parquet(f"{work}/typed")
    typed.where("NOT valid").select("path", "line", "reject_column").write.parquet(rejects)

    table = spark.read.parquet(table_path)
    source = typed.where("valid").select(*table.columns)
    days = source.select(F.to_date("created_at").alias("day"), "month").distinct()
    days = spark.createDataFrame(days.collect(), days.schema)  # days of the calendar
    months = sorted({r["month"] for r in days.collect()})
    if months:
        kept = table.where(F.col("month").isin(months)).withColumn("day", F.to_date("created_at")).join(
            F.broadcast(days.select("day")), "day", "left_anti").select(*table.columns)
        replace_partitions(kept.unionByName(source), table_path, "month", months)


def reload_push_days(spark: SparkSession, tables_dir: str, path_filter: str = "") -> DataFrame:
    """The monthly push table after its days were replaced by the selected push files."""
    path = monthly_table(spark, tables_dir)
    lines = select_files(tables.csv_lines(spark, tables_dir), path_filter, PUSH_SUFFIX)
    reload_days(spark, path, lines, f"{work_path(spark, 'reload_push_days')}/rejects")
    return spark.read.parquet(path).select(*TYPED_PUSH_COLUMNS)


def refresh_push_table_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A push table loaded straight from the raw archives: one row per event,
    with the archive that it was taken from."""
    root = work_path(spark, "refresh_push_table_from_archives")
    refresh_pushes(tables.event_lines(spark, tables_dir), root)
    return refreshed_pushes(spark, root)
