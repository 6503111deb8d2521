"""Access to the stored input tables of a tables folder.

A tables folder holds one Parquet table per name: ``<dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlog.session import configure

EVENT_LINES = "event_lines"
CSV_LINES = "csv_lines"
PUSHES = "pushes"
ARCHIVE_LISTING = "archive_listing"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PUSHES)


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENT_LINES)


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_LINES)


def archive_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE_LISTING)


def read_for_aggregate_pushdown(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table through the V2 reader, whose scans can answer
    ``count(*)``, ``min`` and ``max`` from file footers without reading rows
    (``spark.sql.parquet.aggregatePushdown``).  The V1 reader stays the
    default for every other read (it exposes ``_metadata`` columns)."""
    configure(spark)
    key = "spark.sql.sources.useV1SourceList"
    v1 = spark.conf.get(key)
    spark.conf.set(key, ",".join(x for x in v1.split(",") if x.strip() != "parquet"))
    try:
        return spark.read.parquet(path)
    finally:
        spark.conf.set(key, v1)
