"""The corpus pipeline over documents with odd rows and columns that clash with its own."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from eventlog.llm import jobs
from eventlog.session import work_path

CLASHING = ["key", "windows", "removed", "text_hash", "lost_id", "score", "n_words", "class_id", "others.text", "hits"]


def test_pipeline_with_odd_rows_and_clashing_columns(spark, small_dir, monkeypatch):
    folder = work_path(spark, "pipeline-test")
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels, benchmark = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("labels", "benchmark"))
    item = benchmark.where("size(split(text, ' ')) > 20").first()["text"]
    good = documents.join(labels.where("quality = 1 AND toxic = 0"), "doc_id").where("lang = 'en' AND n_chars > 600")
    text = good.orderBy("doc_id").first()["text"]
    made_up = spark.createDataFrame(
        [(900_001, text), (900_002, text), (900_002, text), (900_003, f"{text[:400]} {item} {text[:300][::-1]}"), (900_004, None), (900_005, ""), (None, None)],
        "doc_id bigint, text string")
    docs = documents.unionByName(made_up, allowMissingColumns=True)
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for c in CLASHING})
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")

    kept = []

    def watched(stage):
        def run(spark, docs, tables_dir):
            out = stage(spark, docs, tables_dir)
            kept.append((docs, out))
            return out
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    result = corpus_pipeline.run(spark, folder)
    for before, after in kept[:-1]:
        assert after.columns == before.columns
    last = kept[-1][0].collect()  # what the filters left
    assert all(r[c] == f"{c} of {r['doc_id'] if r['doc_id'] is not None else 'none'}" for r in last for c in CLASHING)
    ids = [r["doc_id"] for r in last if r["doc_id"] is not None]
    assert len(ids) == len(set(ids)) and not {900_001, 900_002, 900_003} & set(ids)
    assert all(r["n_chars"] == len(r["text"]) for r in last if r["n_chars"] is not None)
    assert result.count() == len(last) and result.columns == ["doc_id", "ids", "decoded"]
    clean = {r["doc_id"] for r in labels.where("quality = 1").collect()}
    assert np.mean([i in set(ids) for i in clean]) > 0.6


def test_stages_accept_no_documents(spark, tiny_dir):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    for stage in (jobs.keep_one_of_near_duplicates, jobs.cut_repeated_passages, jobs.keep_uncontaminated, jobs.encode_documents):
        assert stage(spark, nothing, tiny_dir).count() == 0
