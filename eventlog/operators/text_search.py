"""A stored word index over short texts, and ranked search in it.

The index is two Parquet tables and one row of totals.  Postings are sorted by
word, so a search reads only the row groups that hold its own words, and carry the
length of their text, so ranking needs no look-up per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog.operators.topk import top_k_per_group

#: How soon further repeats of a word stop counting, and how much long texts lose.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased one by one (lower-casing the whole
    text first could add characters that break a run)."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def write_index(texts: DataFrame, path: str) -> None:
    """Index ``texts (text_id, text, label)``, one row for each ``text_id``, in the
    new folder ``path``.  The label comes back with the search's results."""
    texts.select("text_id", "text", "label").write.parquet(f"{path}/texts")
    found = texts.sparkSession.read.parquet(f"{path}/texts").select("text_id", words(F.col("text")).alias("words")).select(
        "text_id", "words", F.size("words").alias("length"))
    postings = found.select("text_id", "length", F.explode("words").alias("word")).groupBy("word", "text_id").agg(
        F.count(F.lit(1)).alias("times"), F.first("length").alias("length"))
    postings.repartitionByRange("word", "text_id").sortWithinPartitions("word", "text_id").write.parquet(f"{path}/postings")
    found.agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, phrases: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best texts for each distinct phrase: ``phrase``, ``rank``,
    ``text_id``, ``label`` and ``score``.

    A text scores for each distinct word of the phrase that it holds: more for rare
    words, for repeats and in short texts.  Equal scores, to four decimals, go by
    ``text_id``.  A phrase none of whose words occurs gives no row.
    """
    totals = spark.read.parquet(f"{path}/totals").first()
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word"))
    asked = spark.createDataFrame(asked.collect(), asked.schema)  # as long as the phrases given
    wanted = sorted({r["word"] for r in asked.collect()})
    postings = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(wanted))
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    weight = F.log(1 + (F.lit(totals["texts"]) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weighted = F.broadcast(asked.join(holders, "word").select("phrase", "word", weight.alias("weight")))  # no longer than asked
    relative = F.col("length") / F.lit(totals["mean_length"])
    part = F.col("weight") * F.col("times") / (
        F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * relative))
    scored = postings.join(weighted, "word").groupBy("phrase", "text_id").agg(F.round(F.sum(part), 4).alias("score"))
    best = top_k_per_group(scored, ["phrase"], [F.col("score").desc(), F.col("text_id").asc()], k,
                           salt_on=F.xxhash64("text_id"))
    labels = spark.read.parquet(f"{path}/texts")
    return labels.join(F.broadcast(best), "text_id").select(  # at most k rows for each phrase
        "phrase", "rank", "text_id", "label", "score")
