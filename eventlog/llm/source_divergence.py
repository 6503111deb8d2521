"""How far the sources of a language differ in their use of words.

A language's vocabulary is the terms that at least ``min_docs`` of its documents
hold.  Most distinct terms of a large corpus are rare, so they are never counted
as wholes: **iceberg prefix refinement** counts, level by level, the documents
that hold a term with a given byte prefix.  A prefix held by too few documents is
dropped with all terms that begin with it, and only the others are extended.
Each level doubles the length; terms end with a zero byte, so that a complete
term is a prefix of its own, and those that survive are the vocabulary.

Documents are split into terms once.  Each keeps its distinct terms in byte
order, with the number of bytes that each shares with the one before it: a
prefix longer than that is new in the document, so documents are counted without
gathering their prefixes again.

Shares of terms are integers, in billionths and smoothed, and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlog.llm.columns import stored
from eventlog.operators.topk import top_k_per_group

MIN_DOCS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5
#: Terms sent on at a time.
BATCH_TERMS = 100_000
#: Bytes of the first level's prefixes.
FIRST_LEVEL = 8
#: Bits of the map that sifts terms (a multiple of 64).
SIEVE_BITS = 1 << 22
#: Terms and sources compared in one task.
BLOCK_TERMS = 2048
BLOCK_SOURCES = 256

#: Letters A-Z and a-z and all non-ASCII bytes make terms; the rest are gaps.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def shared_bytes(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many bytes each entry of ``data`` shares with the entry before it
    (none if it is the ``first`` of its document).  Entries end with a zero
    byte, and those of one document differ."""
    shared = np.zeros(len(starts), np.int64)
    words = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    open_, done = np.flatnonzero(~first), 0
    while len(open_):
        differ = words[starts[open_] + done] != words[starts[open_ - 1] + done]
        some = differ.any(axis=1)
        shared[open_[some]] = done + differ[some].argmax(axis=1)
        open_, done = open_[~some], done + 8
    return shared


def _term_rows(documents: list[tuple[int, Counter]], batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, row, firsts = [], [], [0]
    for index, counts in documents:
        terms += sorted(counts)
        row.append(index)
        firsts.append(len(terms))
    sizes = np.diff(firsts)
    offsets = np.cumsum([0, *(len(t) + 1 for t in terms)])
    data = np.frombuffer(b"\0".join([*terms, b""]), np.uint8)
    first = np.zeros(len(terms), bool)
    first[firsts[:-1]] = True
    of = pa.array(np.repeat(row, sizes))
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(terms), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    n = np.fromiter((counts[t] for (_, counts), low, high in zip(documents, firsts, firsts[1:]) for t in terms[low:high]), np.int64)
    return pa.RecordBatch.from_arrays(
        [batch.column("lang").take(of), batch.column("source").take(of), column.cast(pa.binary()), pa.array(n),
         pa.array(shared_bytes(data, offsets[:-1], first))], names=["lang", "source", "term", "n", "shared"])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents, held = [], 0
        for row, text in enumerate(batch.column("text")):
            counts = Counter((text.as_py() or "").encode().translate(_FOLD).split())
            if counts:
                documents.append((row, counts))
                held += len(counts)
            if held > BATCH_TERMS:
                yield _term_rows(documents, batch)
                documents, held = [], 0
        if documents:
            yield _term_rows(documents, batch)


def document_terms(docs: DataFrame) -> DataFrame:
    """One row for each distinct term of each document: ``lang``, ``source``,
    ``term`` (bytes, a zero at the end), ``n`` (its occurrences) and ``shared``."""
    return docs.select("lang", "source", "text").mapInArrow(
        _split, "lang string, source string, term binary, n bigint, shared bigint")


def sieve(keep: DataFrame, columns: list[str]) -> Callable[..., Column]:
    """A test that every row of ``keep`` passes and few others do: one bit for
    each hash, in a map of fixed size.  The more rows ``keep`` has, the more
    others pass, so callers check the rest themselves."""
    bit = F.pmod(F.xxhash64(*columns), F.lit(SIEVE_BITS))
    words = np.zeros(SIEVE_BITS // 64, np.int64)
    marks = F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))"))
    for word, bits in keep.select(bit.alias("bit")).groupBy(F.expr("bit DIV 64").alias("word")).agg(marks).collect():
        words[word] = bits
    held = F.split(F.lit(",".join(map(str, words.tolist()))), ",").cast("array<bigint>")

    def passes(*values: Column) -> Column:
        place = F.pmod(F.xxhash64(*values), F.lit(SIEVE_BITS))
        word = F.get(held, F.shiftright(place, 6).cast("int"))
        return F.call_function("shiftrightunsigned", word, (place % 64).cast("int")).bitwiseAND(F.lit(1)) == 1

    return passes


def frequent_terms(terms: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(lang, term)`` of the terms that ``min_docs`` documents or more of the
    language hold.  Rows whose prefix was dropped a level before are sifted out;
    the few that slip through can't be held by enough documents either."""
    length, passes, kept = FIRST_LEVEL, None, []
    while True:
        rows = terms.where(F.col("shared") < length)
        if passes is not None:
            half = length // 2
            rows = rows.where((F.length("term") > half) & passes(F.col("lang"), F.substring("term", 1, half)))
        counts = rows.groupBy("lang", F.substring("term", 1, length).alias("prefix")).agg(F.count(F.lit(1)).alias("docs"))
        level = stored(counts.where(F.col("docs") >= min_docs).select("lang", "prefix"), "term-prefixes")
        complete = F.substring("prefix", -1, 1) == F.lit(b"\0")
        kept.append(level.where(complete).select("lang", F.col("prefix").alias("term")))
        alive = level.where(~complete)
        if alive.isEmpty():
            return stored(reduce(DataFrame.unionByName, kept), "vocabulary")
        length, passes = 2 * length, sieve(alive, ["lang", "prefix"])


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1 up."""
    wide = lambda c: c.cast("decimal(20,0)")
    whole = wide(total + SMOOTHING * terms)
    return F.when(terms > 0, 1 + F.call_function("div", wide(F.lit(SCALE)) * wide(count + SMOOTHING), whole)).cast("bigint")


_PAIR = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _differences(group: pa.Table) -> pa.Table:
    """Sums of differences between the sources of two tiles over a block of
    terms.  Terms that none of them use are left out, and each of the others
    counts less the difference that it would have if none used it."""
    group = group.combine_chunks()
    base = group.filter(group.column("term").is_null())
    used = group.filter(group.column("term").is_valid())
    source, tile, unused = base.column("source").to_pylist(), base.column("tile").to_numpy(), base.column("p").to_numpy()
    at = {name: i for i, name in enumerate(source)}
    terms, column = np.unique(np.array(used.column("term").to_pylist(), object), return_inverse=True)
    p = np.repeat(unused[:, None], len(terms), axis=1)
    p[[at[name] for name in used.column("source").to_pylist()], column] = used.column("p").to_numpy()
    lang, left, right = (group.column(c)[0].as_py() for c in ("lang", "left", "right"))
    out = []
    for i in np.flatnonzero(tile == left):
        others = np.flatnonzero(tile == right)
        others = others[others != i]
        values = np.abs(p[others] - p[i]).sum(axis=1) - len(terms) * np.abs(unused[others] - unused[i])
        for j, value in zip(others, values):
            out.append((lang, source[i], source[j], int(value)))
            if left != right:
                out.append((lang, source[j], source[i], int(value)))
    return pa.Table.from_pylist([dict(zip(_PAIR.names, row)) for row in out], schema=_PAIR)


def _numbers(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))


def source_pairs(groups: DataFrame, used: DataFrame) -> DataFrame:
    """For each two sources of a language (``source``, ``item``) the sum of the
    differences between their shares, over its vocabulary.

    ``groups`` has a row for each source (``lang``, ``source``, ``terms``, the
    size of the vocabulary, and ``unused``, the share of a term that it doesn't
    use), and ``used`` the share ``p`` of each term that it uses.  Tasks compare
    tiles of sources over blocks of terms, so they don't grow with either.
    """
    langs = groups.groupBy("lang").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).alias("tiles"),
        F.ceil(F.greatest(F.max("terms"), F.lit(1)) / BLOCK_TERMS).alias("blocks"))
    base = groups.join(langs, "lang").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.col("unused").alias("p"), "tiles", _numbers(F.col("blocks")).alias("block"))
    rows = used.join(langs, "lang").select(
        "lang", "source", "term", "p", "tiles", F.pmod(F.xxhash64("term"), "blocks").alias("block")).unionByName(base)
    tiled = rows.withColumn("tile", F.pmod(F.xxhash64("source"), "tiles")).select("*", _numbers(F.col("tiles")).alias("other"))
    sides = tiled.select("lang", "source", "term", "p", "tile", "block",
                         F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"))
    sums = sides.groupBy("lang", "block", "left", "right").applyInArrow(
        _differences, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    mine = groups.select("lang", "source", "unused", "terms")
    theirs = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    return sums.join(mine, ["lang", "source"]).join(theirs, ["lang", "item"]).select(
        "lang", "source", "item", (F.col("value") + F.col("terms") * F.abs(F.col("unused") - F.col("other_unused"))).alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per source of a language (``lang``, ``source``) ranked findings ``(part,
    item, value, rank)`` in billionths:

    * ``pair``: each other source of the language, by the sum of the differences
      between the two sources' shares of all terms of the vocabulary;
    * ``term``: the ``top_terms`` terms that the source uses more than its
      language does, by the difference between the two shares.

    ``docs`` needs ``text``, ``lang`` and ``source``, where null counts as empty;
    other columns are ignored.  Repeated rows are documents of their own.
    Sources without terms are compared too; in a language without a vocabulary
    all differences are 0.  Ties are ranked by item.  An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stored(document_terms(docs), "document-terms")
    vocabulary = frequent_terms(terms, min_docs)
    text = F.decode(F.substring(F.col("term"), F.lit(1), F.length("term") - 1), "UTF-8")
    passes = sieve(vocabulary, ["lang", "term"])
    likely = terms.where(passes(F.col("lang"), F.col("term"))).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    counts = stored(likely.join(vocabulary, ["lang", "term"]).select("lang", "source", text.alias("term"), "n"), "term-counts")

    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
    groups = stored(groups.withColumn("unused", F.coalesce(share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0))), "source-totals")
    used = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang").select(
        "lang", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("q"))
    special = used.join(usual, ["lang", "term"]).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = [F.col("value").desc(), F.col("item")]
    pairs = source_pairs(groups, used.select("lang", "source", "term", "p")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    ranked = top_k_per_group(special, ["lang", "source"], order, top_terms)
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").unionByName(columns(ranked, "term"))
