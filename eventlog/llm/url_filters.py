"""URL filters: host rules, then the ratio of two character language models.

Two smoothed variable-order Markov models are counted over every URL whose
verdict is known, one over the accepted and one over the rejected.  A URL
scores the difference of its log-likelihoods divided by its length, and is
allowed at or above the threshold that best tells known URLs apart.

The models are a table with a row for each run of characters that occurs, so
they grow with the URLs; each URL's runs are joined with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlog.llm.columns import ascii_lower, bind, stored

#: A character is predicted from up to this many before it.
ORDER = 5
#: Weight, in observations, of the next shorter context's prediction.
BACKOFF = 4.0
#: Without any context each character is taken for one of so many.
ALPHABET = 256
#: One known URL of this many chooses the threshold; the rest train the models.
CALIBRATION = 5
BIN = 0.01
#: Log-likelihoods are summed as whole numbers of this size, so that their order
#: doesn't change a score.
UNIT = 1e-6


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains and all paths that start like ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both empty without ``://``."""
    url, parts = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def address(url: Column) -> Column:
    """All that follows ``://`` (null without it)."""
    return F.regexp_extract(F.when(url.contains("://"), url), r"(?s)^.*?://(.*)$", 1)


def runs(text: Column) -> Column:
    """Each character of ``text`` with the :data:`ORDER` before it, which are line
    feeds before the first.  Case doesn't count, and all digits are one."""
    plain = F.concat(F.lit("\n" * ORDER), F.regexp_replace(ascii_lower(text), "[0-9]", "0"))
    return bind(plain, lambda t: F.transform(
        F.slice(F.sequence(F.lit(1), F.length(t)), 1, F.length(t) - ORDER), lambda i: F.substring(t, i, ORDER + 1)))


def language_models(counts: DataFrame) -> DataFrame:
    """``(run, ratio)``: how much likelier, as a log in :data:`UNIT`, the last
    character of each run is after the others in accepted than in rejected URLs.

    ``counts`` has all runs to be rated and how often accepted (``yes``) and
    rejected (``no``) URLs hold each.  From no context to the longest, each
    prediction is smoothed towards that of the next shorter context.
    """
    shorter = None
    for k in range(ORDER + 1):
        seen = counts.groupBy(F.substring("run", ORDER + 1 - k, k + 1).alias("run")).agg(
            F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        totals = seen.groupBy(F.substring("run", 1, k).alias("context")).agg(
            F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        level = seen.withColumn("context", F.substring("run", 1, k)).join(totals, "context")
        if shorter is None:
            level = level.withColumns({"p_yes": F.lit(1 / ALPHABET), "p_no": F.lit(1 / ALPHABET)})
        else:
            level = level.withColumn("end", F.substring("run", 2, k)).join(shorter.withColumnRenamed("run", "end"), "end")
        shorter = level.select("run", *[
            ((F.col(kind) + BACKOFF * F.col(f"p_{kind}")) / (F.col(f"all_{kind}") + BACKOFF)).alias(f"p_{kind}")
            for kind in ("yes", "no")])
    return shorter.select("run", F.round((F.log("p_yes") - F.log("p_no")) / UNIT).cast("bigint").alias("ratio"))


def score_addresses(known: DataFrame) -> DataFrame:
    """``known`` with the ``score`` of each ``address`` by language models of those
    with a verdict (``accepted`` is not null), and with ``calibrates``, true for
    those among them that were kept out of the models.

    Addresses must be distinct and not empty.
    """
    calibrates = F.col("accepted").isNotNull() & (F.pmod(F.xxhash64("address"), F.lit(CALIBRATION)) == 0)
    urls = stored(known.select("address", "accepted", calibrates.alias("calibrates"),
                               F.monotonically_increasing_id().alias("url")), "url-addresses")
    places = urls.select("url", "accepted", "calibrates", F.explode(runs(F.col("address"))).alias("run"))
    counts = stored(places.groupBy("run").agg(
        F.count_if(F.col("accepted") & ~F.col("calibrates")).alias("yes"),
        F.count_if(~F.col("accepted") & ~F.col("calibrates")).alias("no")), "url-runs")
    models = stored(language_models(counts), "url-models")
    scores = places.select("url", "run").join(models, "run").groupBy("url").agg(
        (F.sum("ratio") * UNIT / F.count(F.lit(1))).alias("score"))
    return urls.join(scores, "url").select("address", "accepted", "calibrates", "score")


def best_threshold(scored: DataFrame) -> DataFrame:
    """One row with the ``threshold`` that, over rows of ``score`` and
    ``accepted``, gives the best mean accuracy of both kinds (0 without rows)."""
    bins = scored.groupBy(F.floor(F.col("score") / BIN).alias("bin")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    lost = F.coalesce(F.sum("yes").over(below), F.lit(0)) / F.greatest(F.sum("yes").over(everything), F.lit(1))
    caught = F.coalesce(F.sum("no").over(below), F.lit(0)) / F.greatest(F.sum("no").over(everything), F.lit(1))
    # Half-way to the next lower score, so that a gap between the kinds is split.
    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(Window.orderBy("bin")), F.col("bin"))) / 2 * BIN
    gains = bins.select(middle.alias("middle"), (caught - lost).alias("gain"))
    best = F.max_by("middle", F.struct(F.col("gain"), -F.abs("middle")))
    return gains.agg(F.coalesce(best, F.lit(0.0)).alias("threshold"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides.  All URLs with a rule are the known
    examples of the two language models, which decide the rest by the whole
    address, its query string included; repeated URLs count once there.  Columns
    of these names are replaced.  A URL that is null, has no ``://`` or nothing
    after it has an empty host and path, scores null and is blocked unless a rule
    allows it.  Without known URLs every score is 0 and everything else is allowed.
    """
    host, path = host_and_path(F.col(url))
    ordered = sorted(rules, key=lambda r: len(r.text), reverse=True)
    first = lambda value: F.coalesce(F.lit(None).cast("string"), *[
        F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in ordered])
    split = pages.drop("score").withColumns({"host": host, "path": path})
    judged = split.withColumns({"rule": first(lambda r: r.text), "verdict": first(lambda r: r.verdict)})

    known = judged.select(address(F.col(url)).alias("address"), (F.col("verdict") == "allow").alias("accepted"))
    scores = stored(score_addresses(known.where("address != ''").distinct()), "url-scores")
    threshold = best_threshold(scores.where("calibrates")).scalar()
    scores = scores.select(F.col("address").alias("scored_address"), "score")
    scored = judged.join(scores, address(judged[url]) == scores["scored_address"], "left").drop(scores["scored_address"])
    return scored.withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")))
