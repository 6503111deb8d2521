"""Session settings and the shared work folder.

Every job calls :func:`configure` first.  Event times are UTC instants: the
session time zone must be UTC for ``hour``, ``to_date`` and partition values
to mean UTC, and Parquet timestamps are written as ``TIMESTAMP_MICROS`` so
that row-group statistics on ``created_at`` can skip data.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Lets V2 Parquet scans answer count/min/max from footers (used where a
    # job reads through the V2 reader for a whole-table count).
    "spark.sql.parquet.aggregatePushdown": "true",
    # A JSON object may repeat a key; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state on disk instead of in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (runtime-settable only)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else one in the
    warehouse, which every machine of a cluster sees too."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/eventlog/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
