"""The corpus pipeline: from raw documents to token ids and their decoded text, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; its
result is stored and read again as the next stage's input, so a failed run
loses one stage at most and no plan grows across stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlog import tables
from eventlog.llm import jobs
from eventlog.session import work_path

STAGES = [
    ("quality classifier", jobs.keep_good_quality),
    ("near duplicates", jobs.keep_one_of_near_duplicates),
    ("repeated passages", jobs.cut_repeated_passages),
    ("benchmark decontamination", jobs.keep_uncontaminated),
    ("BPE encoding and decoding", jobs.encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents through all stages."""
    docs = tables.read_table(spark, tables_dir, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
