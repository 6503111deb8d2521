"""Continuous flattening of archive lines into the seven flat tables.

Each micro-batch is parsed once (persisted while its eight outputs are
written), flattened exactly as the batch conversion does, and written to
``<root>/<table>/batch_id=N`` plus ``<root>/_quarantine/batch_id=N``.
Overwriting a batch's own folder makes a replay after failure idempotent,
and the source offsets in the checkpoint make a restart resume after the
last committed batch: no row is lost or written twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlog.operators import flatten
from eventlog.plans.archive_jobs import quarantine
from eventlog.sources.archives import good_events, parse_event_lines

QUARANTINE = "_quarantine"


def flatten_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_event_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ev = good_events(parsed)
            for table, fn in flatten.FLATTENERS.items():
                fn(ev).write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")
            quarantine(parsed).write.mode("overwrite").parquet(f"{root}/{QUARANTINE}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return write


def stream_flatten(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    w = lines.writeStream.foreachBatch(flatten_batch(root)).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if available_now else w).start()
    if available_now:
        q.awaitTermination()
    return q


def table_row_counts(spark, root: str) -> DataFrame:
    """Rows each flat table holds (tables with no rows are absent)."""
    from eventlog.sinks.files import exists

    parts = []
    for table in flatten.FLAT_TABLES:
        if exists(spark, f"{root}/{table}"):
            parts.append(spark.read.parquet(f"{root}/{table}").agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(table).alias("table_name"), "rows"))
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)
