"""Quality rules per document and per host.

Counts taken from each whole text decide the base rules.  Failures are then
summed by host; each host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to the hosts themselves, so that a host with few
documents is not judged by them alone.  Documents of failing hosts go too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlog.llm.columns import WHITE_SPACE, bind, split_words, window_hashes
from eventlog.session import work_path

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A host fails when its failure rate is surely above this, or above what the
#: prior expects of a host by so many standard deviations.
MAX_HOST_RATE = 0.5
MAX_DEVIATIONS = 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(hashes: Column, width: int) -> Column:
    """How many words lie in runs of ``width`` words that occur twice or more."""
    places = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def twice(p: Column) -> Column:
        same = lambda i, k: F.coalesce(F.get(p, i + k)["h"] == F.get(p, i)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(p, lambda _, i: same(i, 1) | same(i, -1)), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n)

    some = bind(bind(F.sort_array(places), twice), covered)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(some)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of :data:`COUNTS` in place of the text.

    Words lie between ASCII white space; lines end at ``\\n`` and count as
    repeated when they hold a word and equal an earlier line.  Null has none.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    n_lines = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    split = docs.withColumns({
        "words": split_words(F.col(text), WHITE_SPACE),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")), "n_dup_lines": n_lines,
    }).drop(text)
    counted = split.withColumns({
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
        "hashes": window_hashes(F.col("words"), WINDOW),
    }).drop("words")
    counted = counted.withColumn("n_repeat_words", bind(F.col("hashes"), lambda h: repeated_words(h, WINDOW)))
    return counted.drop("hashes").withColumns({c: F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in COUNTS})


def host_verdicts(failures: DataFrame) -> DataFrame:
    """``(host, host_rate, host_failed)`` from rows of ``host`` and ``base_failed``.

    The prior's mean and weight come from the mean and variance of the hosts'
    rates, weighted by their documents (method of moments), less the variance
    that chance alone gives; where nothing is left, all hosts share the mean.

    A host's shrunk rate counts as surely above a limit when it is so by two
    standard deviations of its own: one bad document condemns no host.
    """
    hosts = failures.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed"))
    rates = hosts.agg(F.sum("n").alias("all_n"), F.count(F.lit(1)).alias("hosts"),
                      (F.sum("failed") / F.sum("n")).alias("mean"),
                      F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"))
    spread = rates.select("mean", F.greatest(F.lit(1e-9), (
        F.col("squares") / F.col("all_n") - F.col("mean") ** 2
        - F.col("mean") * (1 - F.col("mean")) * F.col("hosts") / F.col("all_n"))).alias("variance"))
    weight = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1, F.lit(0.0))
    limit = F.least(F.lit(MAX_HOST_RATE), F.col("mean") + MAX_DEVIATIONS * F.sqrt("variance"))
    prior = spread.select(F.struct("mean", weight.alias("weight"), limit.alias("limit"))).scalar()
    shrunk = (F.col("failed") + F.col("prior.mean") * F.col("prior.weight")) / (F.col("n") + F.col("prior.weight"))
    rate = F.col("host_rate")
    doubt = F.sqrt(rate * (1 - rate) / (F.col("n") + F.col("prior.weight") + 1))
    return hosts.withColumn("prior", prior).withColumn("host_rate", shrunk).select(
        "host", "host_rate", (rate - 2 * doubt > F.col("prior.limit")).alias("host_failed"))


def apply_quality_rules(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the counts, ``base_failed``,
    ``host_rate`` and ``kept``.

    A text fails the base rules with fewer than :data:`MIN_WORDS` words, or
    with more than :data:`MAX_REPEATED_PERCENT` percent of them in repeated
    runs.  Rows without a host have no ``host_rate`` and are judged by the
    base rules alone.  Repeated rows are judged one by one.
    """
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    counts = text_counts(docs.select("doc_id", F.col(host).alias("host"), F.col(text).alias("text")))
    path = work_path(docs.sparkSession, "quality-rules")
    counts.withColumn("base_failed", (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)).write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)
    judged = judged.join(host_verdicts(judged), "host", "left")
    kept = ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "host_rate")
