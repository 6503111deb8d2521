"""The text jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog import tables
from eventlog.llm import (
    bpe,
    chat,
    decontamination,
    fast_sketches,
    near_duplicates,
    quality_classifier,
    quality_rules,
    ranked_search,
    repeated_passages,
    source_divergence,
    training_order,
    url_filters,
    warc,
)
from eventlog.llm.quality_classifier import ByteNetwork
from eventlog.llm.url_filters import Rule
from eventlog.session import work_path

#: Rows sent to a Python task at a time: bounds its memory when texts are long.
BATCH_ROWS = 500

URL_RULES = [
    Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return tables.read_table(spark, tables_dir, name)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL alone, before anything is fetched or parsed."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, URL_RULES).drop("url")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its group of copies and near copies and its number of links."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the benchmark items whose passages it holds, and how many words they cover."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hits").cast("bigint")
    return found.select(
        "doc_id", F.col("n_words").cast("bigint"), n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def documents_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, their own and their host's."""
    return quality_rules.apply_quality_rules(_table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number and digest of its BPE token ids and of the text they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_digests(bpe.encode_texts(docs, _vocabulary(), decoded="decoded"))


def _vocabulary() -> str:
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id`` with counts and digests of the columns ``ids`` and ``decoded``."""
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


#: Documents that score below this are rejected.
MIN_QUALITY = 0.3


def _quality_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Trained without the documents held out for measuring its accuracy."""
    return quality_classifier.train_classifier(docs, labels.where(~held_out(F.col("doc_id"))))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, from its bytes alone."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    network = _quality_network(docs, _table(spark, tables_dir, "labels"))
    return quality_classifier.score_texts(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold too."""
    return repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Write conversations as training text and summarise what was written.

    ``turns`` has one whole message per row: ``conv_id``, ``turn``, ``role``
    and ``text``."""
    events = turns.withColumns({"seq": F.lit(0).cast("bigint"), "kind": F.lit("message")})
    path = work_path(turns.sparkSession, "chat")
    chat.format_conversations(events).write.parquet(path)
    return chat.summarise_formatted(turns.sparkSession.read.parquet(path))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    archives = warc.write_archives(_table(spark, tables_dir, "pages"), work_path(spark, "warc"))
    return warc.read_archives(archives).where("last").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def order_for_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents in training order and list the sequences read back."""
    path = work_path(spark, "training-order")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    # The vocabulary has fewer than 65,535 ids, so two bytes hold each.
    training_order.write_in_training_order(docs, path, width=2, encode=partial(bpe.encode_texts, definition=_vocabulary()))
    return training_order.read_in_training_order(spark, path, width=2, digests=True)


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return source_divergence.audit_sources(_table(spark, tables_dir, "documents"))


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item, by shared terms."""
    return ranked_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def sketched_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its group of near copies by runs of four words, and whether it stays as their first."""
    return fast_sketches.sketch_duplicate_groups(_table(spark, tables_dir, "documents"))


# Stages of the corpus pipeline.  Each takes the documents that the stage before
# kept; all but the last return them with the same columns.


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, ``others``: an operator's
    own columns can't clash with theirs."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str], changed: dict[str, Column] | None = None) -> DataFrame:
    """The columns of the documents that were packed, in their order."""
    whole = {"doc_id": F.col("doc_id"), "text": F.col("text")} | (changed or {})
    return packed.select(*[whole.get(c, F.col(f"others.`{c}`")).alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that the quality network rejects."""
    network = _quality_network(docs, _table(spark, tables_dir, "labels"))
    return _unpacked(quality_classifier.score_texts(_packed(docs), network).where(F.col("score") >= MIN_QUALITY), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of copies and near copies: that with the smallest ``doc_id``."""
    return _unpacked(near_duplicates.drop_near_duplicates(_packed(docs)), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without passages that earlier documents hold; documents left empty go."""
    cut = repeated_passages.remove_repeated_passages(_packed(docs)).where(
        (F.size("removed") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    changed = {}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
        changed["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return _unpacked(cut, docs.columns, changed)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that hold a passage of a benchmark."""
    return _unpacked(decontamination.drop_contaminated(_packed(docs), _table(spark, tables_dir, "benchmark")), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, the token ids of each document and the text they decode to."""
    return bpe.encode_texts(docs.select("doc_id", "text"), _vocabulary(), decoded="decoded").select("doc_id", "ids", "decoded")
