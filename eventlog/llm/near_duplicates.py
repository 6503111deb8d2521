"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Two documents are linked when the sets of their five-word windows have a
Jaccard similarity of 0.8 or more.  Each distinct set gets a MinHash
signature, cut into bands; sets that agree on a whole band share a bucket and
are compared on their full n-gram sets.

What keeps the join in proportion to its input:

* Copies (equal sets) are one class from the start, so a text repeated a
  million times is compared once and its copies are only counted.
* Buckets with the same members are compared once, not once per band, and a
  pair is compared only in the first band it shares.
* A large bucket is cut into blocks of bounded size; tasks compare blocks
  with each other and return one row per document, never one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlog.llm import hashing
from eventlog.operators.graph import connected_components
from eventlog.session import cut_lineage

WIDTH = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 128
#: A block of a bucket holds about this many classes and bytes of text.
BLOCK_CLASSES = 256
BLOCK_BYTES = 8 << 20


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The ``(bands, rows)`` with most rows per band, hence fewest chance
    candidates, that still find a pair at the threshold with probability
    ``recall`` using at most ``max_hashes`` hashes."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes are too few for recall {recall} at similarity {threshold}")
    return best


def _signature_batches(bands: int, rows: int, width: int):
    factors = hashing.mix(np.arange(1, bands * rows + 1)) | np.uint64(1)
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("size", pa.int64()),
                        ("k1", pa.int64()), ("k2", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = hashing.text_buffer(batch.column("text"))
        values, owner = hashing.distinct_sorted(*hashing.shingles(hashing.find_words(data, bounds), width))
        having, first = np.unique(owner, return_index=True)
        # Without words there is no set to compare: only the same text is a copy.
        k1 = hashing.mix(batch.column("text_hash").to_numpy().view(np.uint64))
        k2 = np.zeros(len(k1), np.uint64)
        folded = np.zeros((len(having), bands), np.uint64)
        if len(having):
            k1[having] = np.add.reduceat(hashing.mix(values), first)
            k2[having] = np.add.reduceat(hashing.mix(values + np.uint64(1)), first)
            for i, factor in enumerate(factors):
                low = np.minimum.reduceat((values * factor) >> np.uint64(24), first)
                folded[:, i // rows] = hashing.mix(folded[:, i // rows] + low)
        lengths = np.zeros(len(k1) + 1, np.int32)
        lengths[having + 1] = bands
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(bounds)),
            pa.array(k1.view(np.int64)), pa.array(k2.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), pa.array(folded.view(np.int64).ravel())),
        ], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                yield sign(part)

    return run


SIGNATURE_COLUMNS = "doc_id bigint, text_hash bigint, size bigint, k1 bigint, k2 bigint, bands array<bigint>"


def signatures(docs: DataFrame, bands: int, rows: int, width: int = WIDTH) -> DataFrame:
    """Per document: ``(k1, k2)``, which is equal for equal n-gram sets, and
    one value for each band of its MinHash signature (none without words)."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(_signature_batches(bands, rows, width), SIGNATURE_COLUMNS)


def _overlaps(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` sets share.  Values held by one set
    only cannot count, and the rest are multiplied a slice at a time."""
    _, column, held_by = np.unique(values, return_inverse=True, return_counts=True)
    shared = held_by[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((n, n), np.float32)
    step = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (low, low + step))
        has = np.zeros((n, min(step, int(column[-1]) + 1 - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        total += has @ has.T
    return total


def _compare_blocks(width: int, threshold: float):
    schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("to1", pa.int64()), ("to2", pa.int64()),
                        ("linked", pa.int64())])

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        k1, k2 = (group.column(c).to_numpy() for c in ("k1", "k2"))
        keep = np.unique(np.stack([k1, k2]), axis=1, return_index=True)[1]
        group, k1, k2, n = group.take(keep), k1[keep], k2[keep], len(keep)
        band, left, right = (group.column(c)[0].as_py() for c in ("band", "left", "right"))
        bands = np.array(group.column("bands").to_pylist(), dtype=np.int64)
        wanted = np.triu(np.ones((n, n), bool), 1)
        if left != right:
            block = group.column("block").to_numpy()
            wanted &= block[:, None] != block[None, :]
        for earlier in range(band):
            wanted &= bands[:, earlier, None] != bands[None, :, earlier]
        if wanted.any():
            data, bounds = hashing.text_buffer(group.column("text").combine_chunks())
            sets = hashing.distinct_sorted(*hashing.shingles(hashing.find_words(data, bounds), width))
            both = _overlaps(*sets, n)
            sizes = np.bincount(sets[1], minlength=n)
            wanted &= both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-6
        linked = wanted | wanted.T
        root = np.arange(n)
        while True:  # spread the smallest label over the links found here
            lowest = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1, initial=n))
            if (lowest == root).all():
                break
            root = lowest
        some = np.flatnonzero(linked.any(axis=1))
        counts = linked @ group.column("copies").to_numpy()
        return pa.Table.from_arrays([pa.array(x) for x in (k1[some], k2[some], k1[root[some]], k2[root[some]],
                                                          counts[some].astype(np.int64))], schema=schema)

    return compare


def similarity_links(docs: DataFrame, classes: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """Links between classes of equal n-gram sets: rows ``(k1, k2, to1, to2,
    linked)``, where ``to`` is a class of the same linked group and the sum of
    ``linked`` is the number of documents similar to the class's text."""
    members = classes.select("k1", "k2", "size", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("band", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"),
        F.bit_xor("k1").alias("x1"), F.bit_xor("k2").alias("x2"),
    ).where("n > 1")
    once = buckets.groupBy("n", "bytes", "x1", "x2").agg(F.min(F.struct("band", "bucket")).alias("b")).select(
        "b.band", "b.bucket", F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("bytes") / BLOCK_BYTES)).alias("blocks"))
    places = members.join(once, ["band", "bucket"]).groupBy("k1", "k2").agg(
        F.collect_list(F.struct("band", "bucket", "blocks")).alias("places"))  # at most one for each band
    compared = classes.join(places, ["k1", "k2"]).select("k1", "k2", "copies", "bands", "places", "rep.*")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    same = texts["doc_id"].eqNullSafe(compared["doc_id"]) & (texts["text_hash"] == compared["text_hash"])
    pieces = texts.join(compared, same).select("k1", "k2", "copies", "bands", "text", F.explode("places").alias("p"))
    block = F.pmod("k1", F.col("p.blocks"))
    pieces = pieces.select("k1", "k2", "copies", "bands", "text", "p.*", block.alias("block")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    pairs = pieces.select("k1", "k2", "copies", "bands", "text", "band", "bucket", "block",
                          F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    return pairs.groupBy("band", "bucket", "left", "right").applyInArrow(
        _compare_blocks(width, threshold), "k1 bigint, k2 bigint, to1 bigint, to2 bigint, linked bigint")


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD,
                          recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest ``doc_id``
    of its group of copies and near copies, however they are chained) and
    ``n_links`` (how many other documents are similar to it, copies included).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    of fewer than five words are one n-gram.  Texts without words, null among
    them, are linked only to the same text.  Repeated rows count as documents
    of their own.  An empty table gives no rows.
    """
    bands, rows = choose_bands(threshold, recall)
    signed = cut_lineage(signatures(docs, bands, rows, width))
    classes = cut_lineage(signed.groupBy("k1", "k2").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("rep"),
        F.min("doc_id").alias("first_id"), F.any_value("size").alias("size"), F.any_value("bands").alias("bands")))
    links = cut_lineage(similarity_links(docs, classes, width, threshold))
    node = F.struct("k1", "k2")
    groups = connected_components(links.select(
        node.alias("src"), F.struct(F.col("to1").alias("k1"), F.col("to2").alias("k2")).alias("dst")))
    counts = links.groupBy("k1", "k2").agg(F.sum("linked").alias("linked"))
    linked = groups.select("node.*", "component").join(counts, ["k1", "k2"])
    linked = classes.select("k1", "k2", "copies", "first_id").join(linked, ["k1", "k2"], "left")
    named = linked.groupBy(F.coalesce("component", node).alias("component")).agg(F.min("first_id").alias("class_id"))
    verdicts = linked.withColumn("component", F.coalesce("component", node)).join(named, "component").select(
        "k1", "k2", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "k1", "k2").join(verdicts, ["k1", "k2"]).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group, with all
    its columns; of repeated rows with that id, one.  Rows without ``doc_id``
    stay: nothing tells them apart from one another."""
    groups = near_duplicate_groups(docs)
    lost = groups.where("doc_id != class_id").select("doc_id").distinct()
    kept = docs.join(lost, "doc_id", "left_anti")
    named = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id IS NULL"))
