"""Changes to stored, partitioned Parquet tables.

Parquet files are never altered, so a change writes new files.  Only partitions
whose rows change are rewritten: Spark writes the new files of all of them aside
and puts them in place of the old ones when the whole job has succeeded (dynamic
partition overwrite).  All other partitions keep their files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog.session import work_path
from eventlog.sinks import files


def replace_partitions(rows: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Put ``rows``, which may be read from the table itself, in place of the
    partitions ``values``.  A partition left without rows keeps an empty file."""
    left = {r[0] for r in rows.select(column).distinct().collect()}  # a subset of ``values``
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    nothing = rows.sparkSession.createDataFrame([], rows.drop(column).schema)
    for value in set(values) - left:
        nothing.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def delete_rows(spark: SparkSession, path: str, unwanted: Column, partition: str = "month") -> DataFrame:
    """Delete the rows for which ``unwanted`` is true from the table at ``path``.

    Returns a row for each partition that held rows: ``rows_before``,
    ``rows_deleted`` and ``rows_after``, the last as read back from the table.
    A null condition keeps the row."""
    table = spark.read.parquet(path)
    unwanted = F.coalesce(unwanted, F.lit(False))
    found = table.groupBy(partition).agg(
        F.count(F.lit(1)).alias("rows_before"), F.count(F.when(unwanted, 1)).alias("rows_deleted"))
    before = spark.createDataFrame(found.collect(), found.schema)  # one row per partition
    touched = [r[0] for r in before.where("rows_deleted > 0").select(partition).collect()]
    if touched:
        replace_partitions(table.where(F.col(partition).isin(touched) & ~unwanted), path, partition, touched)
    after = spark.read.schema(table.schema).parquet(path).groupBy(partition).agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, partition, "left").withColumn("rows_after", F.coalesce("rows_after", F.lit(0)))


def _append(rows: DataFrame, path: str, partition: str) -> None:
    """Sorted by id, so that a later look-up of ids skips most of the table."""
    rows.repartitionByRange(partition, "id").sortWithinPartitions(partition, "id").write.mode("append").partitionBy(
        partition).parquet(path)


def upsert_by_id(rows: DataFrame, path: str, rank: Column, partition: str, work: str | None = None) -> None:
    """Bring ``rows``, one for each ``id``, into the table at ``path``, which
    holds each id once: of the stored row and the new one, that with the lower
    ``rank`` (an expression on the table's columns) stays.

    New ids are appended.  Only partitions with a row that gives way are
    rewritten, before anything is appended, so the table never holds an id twice.
    Repeating an upsert, whole or cut off at any point, gives the same table.
    ``rows`` is read several times and must be stored.  The ids that meet a
    stored one are noted in the folder ``work`` (by default a new one).
    """
    spark = rows.sparkSession
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return
    if not files.exists(spark, path):
        return _append(rows, path, partition)
    table = spark.read.schema(rows.schema).parquet(path)
    known = table.where(F.col("id").between(low, high)).select("id", F.col(partition).alias("stored_in"), rank.alias("stored"))
    met = rows.select("id", rank.alias("new")).join(known, "id").select(
        "id", "stored_in", (F.col("new") < F.col("stored")).alias("better"))
    seen = f"{work or work_path(spark, 'upsert')}/met"
    met.write.mode("overwrite").parquet(seen)
    met = spark.read.schema(met.schema).parquet(seen)
    changed = rows.join(met.where("NOT better"), "id", "left_anti")
    touched = [r[0] for r in met.where("better").select("stored_in").distinct().collect()]  # partitions
    if touched:
        gone = met.where("better").select("id", F.col("stored_in").alias(partition))
        inside = F.col(partition).isin(touched)
        kept = table.where(inside).join(gone, ["id", partition], "left_anti")
        replace_partitions(kept.unionByName(changed.where(inside)), path, partition, touched)
        changed = changed.where(~inside)
    _append(changed, path, partition)
