"""Table maintenance: compaction of monthly partitions and statistics.

Plain Parquet has no transactions, so compaction writes each chosen month
to a staging folder, confirms the staged row counts equal the originals,
and only then swaps the folders, one rename per month.  The replaced files
are kept under a hidden ``_replaced`` folder (Spark readers skip names
starting with ``_``) rather than deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlog.functions.hashes import bytes_to_hex
from eventlog.functions.times import utc_iso_seconds
from eventlog.sinks import files
from eventlog.sinks.layouts import CLUSTER_KEYS

STREAM_LOG = "_spark_metadata"


def month_file_stats(table: DataFrame) -> DataFrame:
    """Rows and distinct data files per month of a monthly table."""
    return table.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(F.col("_metadata.file_path")).alias("files")
    )


def compact_months(
    spark: SparkSession, table_path: str, months: list[int] | None = None, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Rewrite chosen months (all by default) into sorted files of at most
    ``rows_per_file`` rows.  Returns month, rows_before, rows_after,
    files_before, files_after for each chosen month that has rows.
    """
    if files.exists(spark, f"{table_path}/{STREAM_LOG}"):
        raise ValueError(f"{table_path} is a streaming sink; compact a copy, never the live table")
    table = spark.read.parquet(table_path)
    chosen = table if months is None else table.where(F.col("month").isin(list(months)))
    before = month_file_stats(chosen).withColumnsRenamed({"rows": "rows_before", "files": "files_before"})
    before = spark.createDataFrame(before.collect(), before.schema)  # one row per month: a fixed snapshot
    present = [r["month"] for r in before.select("month").collect()]
    if not present:
        return before.select("month", "rows_before", F.col("rows_before").alias("rows_after"),
                             "files_before", F.col("files_before").alias("files_after"))

    run = uuid.uuid4().hex
    staging = f"{table_path}/_compact_{run}"
    keys = ["month", *CLUSTER_KEYS]
    (
        chosen.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("month")
        .parquet(staging)
    )
    staged = month_file_stats(spark.read.parquet(staging)).select("month", F.col("rows").alias("staged"))
    mismatched = before.join(staged, "month", "full").where(
        F.col("staged").isNull() | F.col("rows_before").isNull() | (F.col("staged") != F.col("rows_before"))
    )
    if mismatched.limit(1).count():
        raise RuntimeError(f"compaction of {table_path} staged different row counts; table left unchanged")
    for m in present:
        files.rename(spark, f"{table_path}/month={m}", f"{table_path}/_replaced/{run}/month={m}")
        files.rename(spark, f"{staging}/month={m}", f"{table_path}/month={m}")
    after = month_file_stats(spark.read.parquet(table_path).where(F.col("month").isin(present)))
    after = after.withColumnsRenamed({"rows": "rows_after", "files": "files_after"})
    return before.join(after, "month").select("month", "rows_before", "rows_after", "files_before", "files_after")


def _as_text(c: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        return utc_iso_seconds(c)
    if dtype == "binary":
        return bytes_to_hex(c)
    return c.cast("string")


def column_statistics(df: DataFrame) -> DataFrame:
    """Exact per-column statistics: rows, nulls, distinct non-null values and
    min/max as text (timestamps as UTC ISO seconds, binary as lowercase hex;
    Spark orders binary by unsigned bytes and strings by code point).

    One scan gives everything but the distinct values.  Those of each column are
    counted by a scan of its own, which reads and shuffles no other: counting
    them in one pass would copy every row once per column."""
    names = [f"`{name}`" for name, _ in df.dtypes]
    seen = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(c).alias("present"), F.min(c).alias("low"), F.max(c).alias("high")).alias(f"c{i}") for i, c in enumerate(names)])
    one = [F.struct(
        F.lit(name).alias("column_name"), "rows", (F.col("rows") - F.col(f"c{i}.present")).alias("nulls"),
        _as_text(F.col(f"c{i}.low"), dtype).alias("min_value"), _as_text(F.col(f"c{i}.high"), dtype).alias("max_value"),
    ) for i, (name, dtype) in enumerate(df.dtypes)]
    distinct = reduce(DataFrame.unionByName, [
        df.select(F.col(c).alias("value")).distinct().agg(F.lit(name).alias("column_name"), F.count("value").alias("distinct_values"))
        for c, (name, _) in zip(names, df.dtypes)])
    return seen.select(F.inline(F.array(*one))).join(F.broadcast(distinct), "column_name").select(  # one row per column
        "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value")


def analyze_table(spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None) -> str:
    """Compute planner statistics (``ANALYZE TABLE``) for the Parquet table at
    ``path``.  Its files stay where they are: the catalog gets an external
    table over them, whose name is returned."""
    name = f"eventlog.table_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql("CREATE DATABASE IF NOT EXISTS eventlog")
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    partitioned = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return name


def scattered_months(table: DataFrame, months: list[int], rows_per_file: int) -> list[int]:
    """Those of ``months`` with over twice the files that their rows need."""
    stats = month_file_stats(table.where(F.col("month").isin(months)))
    needed = F.ceil(F.col("rows") / rows_per_file)
    return [r["month"] for r in stats.where(F.col("files") > 2 * needed).select("month").collect()]
