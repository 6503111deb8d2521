"""Approximate aggregates and a membership filter, all built-in aggregates.

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``)
* heavy hitters:   frequent-items sketch (``approx_top_k``), bounded memory
* quantiles:       Greenwald-Khanna (``percentile_approx``)
* sampling:        Bernoulli row sample (``sample``)
* membership:      a Bloom filter whose bits are computed and OR-ed by
                   Spark aggregates and stored as a small table of 64-bit
                   words; lookups join against it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hll_log_k(relative_error: float) -> int:
    """Sketch size (log2 of the register count) whose standard error,
    about 1.04 / sqrt(2^k), is at most ``relative_error``."""
    return min(21, max(4, math.ceil(math.log2((1.04 / relative_error) ** 2))))


def approx_distinct(col: str, relative_error: float) -> Column:
    """HyperLogLog estimate of distinct values (Apache DataSketches,
    ``hll_sketch_agg``).  ``relative_error`` is the standard error, so ask
    for a few times less than the error a caller must stay within.

    The sketch is one binary value per group, merged across tasks; Spark's
    ``approx_count_distinct`` at high precision instead carries one
    aggregation-buffer field per register word, which is far slower."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, hll_log_k(relative_error))).cast("double")


def heavy_hitters(df: DataFrame, col: str, min_share: float, max_items: int = 20_000) -> DataFrame:
    """Values holding at least ``min_share`` of rows, with their share.

    One pass: ``approx_top_k`` keeps a frequent-items sketch of at most
    ``max_items`` counters per task and merges them.  Its count error is at
    most about ``3.5 / max_items`` of the rows, so with the default any
    value above the threshold is found and its share is within 0.0002.
    Values are kept down to ``min_share`` minus that error bound.
    """
    error = 3.5 / max_items
    cut = min_share - error
    k = max(1, int(math.ceil(1.0 / max(cut, 1e-9))))
    sk = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({col}, {k}, {max_items})").alias("_top"),
    )
    items = sk.select("_n", F.explode("_top").alias("_it"))
    share = (F.col("_it.count") / F.col("_n")).cast("double")
    # Cut below the threshold by the error bound, so a value whose true share
    # reaches the threshold is never missed; anything kept is still within
    # twice the bound of it.
    return items.select(F.col("_it.item").alias(col), share.alias("share")).where(F.col("share") >= cut)


def quantiles(col: str, fractions: list[float], accuracy: int = 10_000) -> Column:
    """Values at ``fractions``; rank error at most 1/``accuracy`` of n."""
    return F.percentile_approx(col, fractions, accuracy)


def bloom_parameters(expected_items: int, false_positive_rate: float) -> tuple[int, int]:
    """Bits (a multiple of 64) and hash count of a Bloom filter."""
    n = max(1, expected_items)
    bits = int(math.ceil(-n * math.log(false_positive_rate) / (math.log(2) ** 2)))
    bits = max(64, (bits + 63) // 64 * 64)
    hashes = max(1, int(round(bits / n * math.log(2))))
    return bits, hashes


def _positions(value: Column, bits: int, hashes: int) -> Column:
    """The ``hashes`` bit positions of a value (double hashing of two
    independent 64-bit hashes)."""
    # Both hashes are reduced modulo the bit count first, so the combination
    # stays far from 64-bit overflow.
    h1 = F.pmod(F.xxhash64(value), F.lit(bits))
    h2 = F.pmod(F.xxhash64(F.concat(F.lit("\u0001"), value)), F.lit(bits))
    return F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda i: F.pmod(h1 + i.cast("bigint") * h2, F.lit(bits)),
    )


def build_bloom(values: DataFrame, col: str, bits: int, hashes: int) -> DataFrame:
    """The filter as rows ``(word, bits)``: word index and its 64 bits.

    Each value's positions are exploded and OR-ed per word with ``bit_or``,
    a combinable aggregate, so the build is one map-side-reduced shuffle of
    at most ``bits / 64`` keys.
    """
    pos = values.select(F.explode(_positions(F.col(col), bits, hashes)).alias("p"))
    return pos.groupBy((F.col("p") / 64).cast("bigint").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 AS INT))")).alias("bits")
    )


# Largest filter (in 64-bit words, 16 bytes per row once stored) that is
# broadcast to the lookups: 1M words, about 16 MB.
BROADCAST_WORDS = 1 << 20


def bloom_lookup(queries: DataFrame, col: str, bloom: DataFrame, bits: int, hashes: int) -> DataFrame:
    """For each distinct query value, ``maybe_present``: all its bits set.

    The filter holds at most ``bits / 64`` rows, known before the join, so
    it is broadcast when that bound is within ``BROADCAST_WORDS``; a larger
    filter is joined by shuffling both sides on the word index.
    """
    q = queries.select(F.col(col).alias("_q")).distinct()
    probes = q.select("_q", F.posexplode(_positions(F.col("_q"), bits, hashes)).alias("_i", "p"))
    probes = probes.withColumn("word", (F.col("p") / 64).cast("bigint"))
    side = F.broadcast(bloom) if bits // 64 <= BROADCAST_WORDS else bloom
    hit = probes.join(side, "word", "left").select(
        "_q",
        F.coalesce(F.expr("(shiftright(bits, cast(p % 64 AS INT)) & 1L) = 1L"), F.lit(False)).alias("_set"),
    )
    return hit.groupBy("_q").agg(F.bool_and("_set").alias("maybe_present")).withColumnRenamed("_q", col)
