"""Benchmark decontamination: find benchmark passages inside documents.

Both sides are cut into windows of ten words.  The windows of all benchmark
items form a hash set, broadcast while it is small enough; every window of
every document is looked up in it, and what is found is compared word by word
before it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlog.llm.columns import NOT_WORD, ascii_lower, bind, split_words, window_hashes

WINDOW = 10
#: Benchmark windows to broadcast at most (about 200 bytes each in memory);
#: more are joined by a shuffle on the window's hash.
BROADCAST_WINDOWS = 500_000
#: Every third word of a window makes its hash; the rest is compared.
STEP = 3


def words_of(text: Column) -> Column:
    return split_words(ascii_lower(text), NOT_WORD)


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``(hash, length, words, items)``: each distinct window and the items
    that hold it.  An item of fewer words than ``width``, but not none, is one
    window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("all"))
    items = items.where(F.size("all") > 0).withColumn("length", F.least(F.size("all"), F.lit(width)))
    cut = items.select("item_id", "length", "all", F.explode(F.sequence(F.lit(1), F.size("all") - F.col("length") + 1)).alias("at"))
    cut = cut.select("item_id", "length", F.slice("all", F.col("at"), F.col("length")).alias("words"))
    return cut.groupBy("length", "words").agg(F.collect_set("item_id").alias("items"))


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``hits``
    (the numbers of the words inside benchmark windows, from 0, in order) and
    ``items`` (the ids of the items found, sorted).

    Null texts and texts without words have no hits; null items and items
    without words are never found.  Repeated rows each give a row.
    """
    known = benchmark_windows(benchmark, width)
    sizes = {r["length"]: r["n"] for r in known.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    lengths = sorted(sizes)  # at most ``width`` of them
    # The row number only tells the rows of this one scan apart.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"),
                       words_of(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))

    # Windows of every length, one after the other; where each length begins:
    begins = [F.lit(0)]
    for length in lengths:
        begins.append(begins[-1] + F.greatest(F.col("n_words") - length + 1, F.lit(0)))
    none = F.lit(None).cast("int")
    of_length = lambda value: F.coalesce(none, *[
        F.when(F.col("place") < begins[k + 1], value(k)) for k in range(len(lengths))])
    hashes = F.concat(F.array().cast("array<bigint>"), *[window_hashes(F.col("words"), n, STEP) for n in lengths])
    windows = rows.withColumn("hashes", hashes).select(
        "doc_id", "text_hash", "row", "n_words", "words", F.posexplode_outer("hashes").alias("place", "hash"))
    windows = windows.select("doc_id", "text_hash", "row", "n_words", "place", "hash",
                             of_length(lambda k: F.col("place") - begins[k]).alias("at"),
                             F.slice("words", of_length(lambda k: F.col("place") - begins[k]) + 1,
                                     of_length(lambda k: F.lit(lengths[k]))).alias("window"))
    hashed = None
    for length in lengths:
        part = known.where(F.col("length") == length).select(
            F.element_at(window_hashes(F.col("words"), length, STEP), 1).alias("known_hash"), "words", "items")
        hashed = part if hashed is None else hashed.unionByName(part)
    if hashed is None:
        hashed = known.select(F.lit(0).cast("bigint").alias("known_hash"), "words", "items")
    small = F.broadcast(hashed) if sum(sizes.values()) <= BROADCAST_WINDOWS else hashed
    found = windows.join(small, F.col("hash") == F.col("known_hash"), "left").withColumn(
        "items", F.when(F.col("window") == F.col("words"), F.col("items")))
    # Each document keeps its first window, found or not, and all that are found.
    found = found.where("place IS NULL OR place = 0 OR items IS NOT NULL")
    inside = F.when(F.col("items").isNotNull(), F.sequence("at", F.col("at") + F.size("words") - 1))
    sorted_set = lambda lists: F.sort_array(F.array_distinct(F.flatten(F.collect_set(lists))))
    return found.groupBy("row").agg(
        F.any_value("doc_id").alias("doc_id"), F.any_value("text_hash").alias("text_hash"),
        F.any_value("n_words").alias("n_words"), sorted_set(inside).alias("hits"), sorted_set(F.col("items")).alias("items"),
    ).drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    lost = find_passages(docs, benchmark).where(F.size("hits") > 0).select(F.col("doc_id").alias("lost_id"), "text_hash")
    same = docs["doc_id"].eqNullSafe(F.col("lost_id")) & (F.xxhash64(docs["text"]) == F.col("text_hash"))
    return docs.join(lost.distinct(), same, "left_anti")
