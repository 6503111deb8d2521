"""Substring de-duplication by content-defined chunks.

A rolling gear hash cuts each text into chunks of variable length where the hash
is the lowest around, so an insertion moves no cut but those beside it and a
passage has the same chunks wherever it stands.  The digests of the chunks tell
which earlier document holds a part of a text.  What stands around the shared
chunks there is then compared with the text, window by window of
:data:`MIN_BYTES` bytes: a passage goes to where the two documents really
differ, and text pieced together from several documents stays.  Upper and lower
case of A-Z count as equal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlog.llm import hashing

#: Shared passages of fewer bytes stay, about fifteen words.
MIN_BYTES = 90
#: So many bytes decide a hash, and it cuts if none of so many beside it is lower:
#: chunks have over ``BESIDE`` bytes, about twice as many on average.
ROLLED, BESIDE = 16, 20
#: Text without cuts, such as one word over and over, is cut after so many bytes.
MAX_CHUNK = 256
#: Bytes of the earlier document compared before and after the start of a shared
#: chunk.  A passage rarely goes further without another chunk.
BEFORE, AFTER = 192, 256

_GEAR = (hashing.BYTE_VALUE >> np.uint64(40)).astype(np.uint16)
_GEAR[65:91] = _GEAR[97:123]
#: Characters of scripts that part words by spaces: ASCII and those of two bytes.
_LETTER = rb"(?:[0-9A-Za-z]|[\xc2-\xdf][\x80-\xbf])"
_LETTERS, _LAST_LETTERS = re.compile(_LETTER + rb"+"), re.compile(_LETTER + rb"+\Z")


def _lowest(values: np.ndarray, count: int) -> np.ndarray:
    """The minimum of each ``count`` neighbouring values."""
    width = 1
    while width < count:
        step = min(width, count - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def cut_chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the chunks of a batch of texts.

    Only bytes of the text itself decide a cut, so equal texts have equal chunks.
    """
    n, cuts = len(data), np.empty(0, np.int64)
    if n > 2 * BESIDE:
        gear, rolled = _GEAR[data], np.zeros(n, np.uint16)
        for k in range(ROLLED):
            rolled[k:] += gear[: n - k] << np.uint16(k)
        around = _lowest(rolled, BESIDE)
        middle = rolled[BESIDE : n - BESIDE]
        cuts = np.flatnonzero((middle < around[: len(middle)]) & (middle <= around[BESIDE + 1 :])) + BESIDE + 1
        text_of = np.searchsorted(bounds, cuts - 1, side="right") - 1
        cuts = cuts[(cuts - bounds[text_of] >= ROLLED + BESIDE) & (bounds[text_of + 1] - cuts >= BESIDE)]
    edges = np.unique(np.concatenate([bounds, cuts]))
    pieces = -(-np.diff(edges) // MAX_CHUNK)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(edges[:-1], pieces) + nth * MAX_CHUNK
    return starts, np.append(starts[1:], edges[-1:])[: len(starts)]


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct chunk of a text with its first place there.  Texts too short
    for a passage have none."""
    for batch in batches:
        for part in hashing.slices(batch, "text"):
            data, bounds = hashing.text_buffer(part.column("text"))
            starts, ends = cut_chunks(data, bounds)
            text_of = np.searchsorted(bounds, starts, side="right") - 1
            digests = hashing.range_hashes(data, starts, ends)
            _, new = np.unique(hashing.mix(digests + text_of.astype(np.uint64)), return_index=True)
            new.sort()  # rows of one document side by side compress better
            new = new[np.diff(bounds)[text_of[new]] >= MIN_BYTES]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests[new].view(np.int64)), part.column("key").take(pa.array(text_of[new])),
                 pa.array((starts - bounds[text_of])[new].astype(np.int32))], ["digest", "key", "start"])


def _windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and hash of all windows of :data:`MIN_BYTES` bytes."""
    counts = np.maximum(np.diff(bounds) - MIN_BYTES + 1, 0)
    text_of = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text_of)) + (bounds[:-1] - np.cumsum(counts) + counts)[text_of]
    return at, text_of, hashing.range_hashes(data, at, at + MIN_BYTES)


def _whole_words(text: bytes, start: int, stop: int) -> tuple[int, int]:
    """The range without characters and words that it holds only in part."""
    while start < stop and text[start] & 0xC0 == 0x80:
        start += 1
    while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop -= 1
    if _LAST_LETTERS.search(text, max(0, start - 2), start) and (word := _LETTERS.match(text, start, stop)):
        start = word.end()
    if _LETTERS.match(text, stop) and (word := _LAST_LETTERS.search(text, start, stop)):
        stop = word.start()
    return start, stop


def _repeated_spans(text: bytes, held: pa.Array) -> list[tuple[int, int]]:
    """The byte ranges of ``text`` that stand in one of the pieces ``held``."""
    held = held.cast(pa.large_binary())
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in held.to_pylist()])]).astype(np.int64)
    at, _, mine = _windows(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    theirs = _windows(np.frombuffer(b"".join(held.to_pylist()), np.uint8), bounds)[2]
    at = at[np.isin(mine, theirs)]
    change = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + MIN_BYTES, minlength=len(text) + 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0]))).tolist()
    spans = [_whole_words(text, *span) for span in zip(edges[::2], edges[1::2])]
    return [(a, b) for a, b in spans if b - a >= MIN_BYTES]


def _document_key(docs: DataFrame) -> Column:
    """The ``doc_id``; documents without one come last, told apart by their text."""
    return F.coalesce(docs["doc_id"].cast("bigint"), F.shiftrightunsigned(F.xxhash64(docs["text"]), 1))


def shared_pieces(keyed: DataFrame) -> DataFrame:
    """Per ``later`` document the pieces of earlier ones, ``held``, that its
    shared chunks point to.

    A chunk points to the first document that holds it.  Pieces near each other
    are one, so their size follows that of the shared text.
    """
    chunks = keyed.select("key", "text").mapInArrow(_chunk_rows, "digest bigint, key bigint, start int")
    firsts = chunks.groupBy("digest").agg(F.min("key").alias("first"), F.min_by("start", "key").alias("start"))
    shared = chunks.select("digest", F.col("key").alias("later")).join(firsts.hint("merge"), "digest").where("later > first")
    inside = Window.partitionBy("later", "first").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(inside) > BEFORE + AFTER, F.lit(True))
    pieces = shared.select("later", "first", "start", apart.cast("int").alias("apart")).withColumn(
        "piece", F.sum("apart").over(inside)).groupBy("later", "first", "piece").agg(
        F.greatest(F.min("start") - BEFORE, F.lit(0)).alias("low"), (F.max("start") + AFTER).alias("high"))
    text = F.substring(F.col("text").cast("binary"), F.col("low") + 1, F.col("high") - F.col("low"))
    found = pieces.hint("merge").join(keyed, F.col("first") == F.col("key")).select("later", text.alias("piece"))
    return found.groupBy("later").agg(F.collect_list("piece").alias("held"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without passages that an earlier document holds too, and with
    ``removed``: the byte ranges ``start`` to ``stop`` taken out of the text.

    Every row stays, with an empty text if all of it was repeated; null stays
    null.  Rows of one ``doc_id`` are one document, whose own repetitions
    stay.  Passages lose no part of a word.  The columns ``key``, ``later``,
    ``held`` and ``removed`` are replaced.
    """
    docs = docs.drop("key", "later", "held", "removed")
    keyed = docs.withColumn("key", _document_key(docs))
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), [[] for _ in range(len(batch))]
            held = batch.column("held")
            for row in np.flatnonzero(held.is_valid().to_numpy(zero_copy_only=False)).tolist():
                data = texts[row].encode()
                spans = _repeated_spans(data, held[row].values)
                if spans:
                    edges = [0, *[x for s in spans for x in s], len(data)]
                    texts[row] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                    removed[row] = [{"start": a, "stop": b} for a, b in spans]
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, span)], [*names, "removed"])

    added = StructType.fromDDL("removed array<struct<start:bigint,stop:bigint>>")
    schema = StructType([*docs.schema.fields, *added.fields])
    held = shared_pieces(keyed)
    return keyed.join(held.hint("merge"), keyed["key"] == held["later"], "left").mapInArrow(cut, schema)
