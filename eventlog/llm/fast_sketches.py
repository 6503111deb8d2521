"""Near-duplicate groups by fast similarity sketching.

A document's set holds its distinct runs of four words, and two documents are
linked when their sets have a Jaccard similarity of 0.8 or more.

**Sketch.**  A set is thrown at the coordinates of its sketch in steps: each
step hashes every element to one coordinate, and a coordinate keeps the least
hash of the first step that reached it.  A large set fills the sketch in one or
two steps, where one hash function for each coordinate would need a hundred.
After as many random steps as there are coordinates, each further step throws
all elements at the next coordinate, so none stays empty.  Two sets agree on a
coordinate with a probability equal to their similarity, and the share of
agreeing coordinates is concentrated around it.

**Candidates.**  Sets that agree on a whole band of coordinates share a bucket.
Equal sets are one class from the start.

**Verification** compares full sets, in two passes:

1. each class with the first class of each of its buckets: in a group of near
   copies this links nearly all, at a cost in proportion to the group;
2. in buckets whose classes are still in different groups: those outside the
   bucket's largest group with all others, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlog.llm import hashing
from eventlog.llm.columns import stored
from eventlog.llm.near_duplicates import choose_bands
from eventlog.operators.graph import connected_components

WIDTH = 4
PERCENT = 80
#: A block holds about this many texts and bytes.
BLOCK_TEXTS = 256
BLOCK_BYTES = 4 << 20
_EMPTY = np.uint64(2**64 - 1)


def sketch_sets(values: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """Sketches of ``size`` coordinates for ``n`` sets of 64-bit hashes; the
    set of ``values[i]`` is ``owner[i]``.  Every set needs an element."""
    sketch = np.full(n * size, _EMPTY)
    for step in range(2 * size):
        hashes = hashing.mix(values + np.uint64((step + 1) * 0xD1342543DE82EF95 % 2**64))
        coordinate = (hashes % np.uint64(size)).astype(np.int64) if step < size else step - size
        cell = owner * size + coordinate
        free = sketch[cell] == _EMPTY
        np.minimum.at(sketch, cell[free], hashes[free])
        unfilled = (sketch.reshape(n, size) == _EMPTY).any(axis=1)[owner]
        if not unfilled.any():
            break
        values, owner = values[unfilled], owner[unfilled]
    return sketch.reshape(n, size)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``width`` words of each text, and the text they belong to."""
    words = hashing.find_words(*hashing.text_buffer(texts), hashing.NOT_SPACE)
    return hashing.distinct_sorted(*hashing.shingles(words, width))


SIGNED = "doc_id bigint, text_hash bigint, bytes bigint, n_shingles bigint, k1 bigint, k2 bigint, buckets array<bigint>"


def _sign(bands: int, rows: int, width: int):
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        values, owner = shingle_sets(texts, width)
        n = len(texts)
        sizes = np.bincount(owner, minlength=n)
        having = np.flatnonzero(sizes)
        k1, k2, buckets = np.zeros(n, np.uint64), np.zeros(n, np.uint64), np.zeros((0, bands), np.uint64)
        if len(having):
            first = np.searchsorted(owner, having)
            k1[having] = np.add.reduceat(hashing.mix(values), first)
            k2[having] = np.add.reduceat(hashing.mix(values + np.uint64(1)), first)
            sketch = sketch_sets(values, np.searchsorted(having, owner), len(having), bands * rows)
            buckets = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(having), 1))
            for row in range(rows):
                buckets = hashing.mix(buckets + sketch[:, row::rows])
        ends = np.concatenate([[0], np.cumsum((sizes > 0) * bands)])
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(hashing.text_buffer(texts)[1])),
            pa.array(sizes), pa.array(k1.view(np.int64)), pa.array(k2.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(buckets.view(np.int64).ravel())),
        ], names=["doc_id", "text_hash", "bytes", "n_shingles", "k1", "k2", "buckets"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text", 4 << 20):
                yield sign(part)

    return run


def _compare_pairs(width: int, percent: int):
    """Rows ``(id, other)`` whose texts ``text`` and ``other_text`` are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text", 4 << 20):
                n = len(part)
                sets = [shingle_sets(part.column(c), width) for c in ("text", "other_text")]
                sizes = sum(np.bincount(owner, minlength=n) for _, owner in sets)
                values, owner = (np.concatenate(x) for x in zip(*sets))
                union = np.bincount(hashing.distinct_sorted(values, owner)[1], minlength=n)
                alike = 100 * (sizes - union) >= percent * union
                yield part.select(["id", "other"]).filter(pa.array(alike))

    return run


def _blocks(count: Column, size: Column) -> Column:
    return F.ceil(F.greatest(count / BLOCK_TEXTS, size / BLOCK_BYTES, F.lit(1)))


def _each(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))


def links_to_first(shared: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(id, other)`` between classes and the first class of a bucket.
    A class that is first for many is repeated, once for each block of them."""
    firsts = shared.groupBy("bucket").agg(F.min("id").alias("other"))
    pairs = stored(shared.join(firsts, "bucket").where("id != other").select("id", "other", "bytes").distinct(), "sketch-pairs")
    followers = pairs.groupBy("other").agg(_blocks(F.count(F.lit(1)), F.sum("bytes")).alias("blocks"))
    left = pairs.join(followers, "other").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).join(texts, "id")
    right = followers.select("other", _each("blocks").alias("block")).join(
        texts.select(F.col("id").alias("other"), F.col("text").alias("other_text")), "other")
    both = left.select("id", "other", "block", "text").join(right, ["other", "block"])
    return both.select("id", "other", "text", "other_text").mapInArrow(_compare_pairs(width, percent), "id bigint, other bigint")


def _compare_blocks(width: int, percent: int):
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, label = (group.column(c).to_numpy() for c in ("id", "label"))
        rest = group.column("rest").to_numpy(zero_copy_only=False)
        n, rows, columns = len(ids), np.flatnonzero(rest), np.flatnonzero(~rest)
        values, owner = shingle_sets(group.column("text").combine_chunks(), width)
        sizes = np.bincount(owner, minlength=n)
        value = np.unique(values, return_inverse=True)[1]
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        both = np.zeros((len(rows), len(columns)), np.float32)
        step = 4096  # values compared at a time
        for low in range(0, int(value[-1]) + 1 if len(value) else 0, step):
            a, b = np.searchsorted(value, (low, low + step))
            has = np.zeros((n, step), np.float32)
            has[owner[a:b], value[a:b] - low] = 1
            both += has[rows] @ has[columns].T
        both = both.astype(np.int64)
        union = sizes[rows][:, None] + sizes[columns][None, :] - both
        linked = (100 * both >= percent * union) & (label[rows][:, None] != label[columns][None, :])
        i, j = np.nonzero(linked)
        # Of several links between two groups, one says it all.
        edges = np.unique(np.stack([label[rows[i]], label[columns[j]]]), axis=1)
        return pa.table({"id": edges[0], "other": edges[1]})

    return compare


def links_between_groups(shared: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(id, other)`` between groups (``label``) that meet in a bucket."""
    by_label = shared.groupBy("bucket", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("id")).alias("x"))
    mixed = by_label.groupBy("bucket").agg(
        F.max(F.struct("n", "label", "bytes")).alias("most"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"),
        F.bit_xor("x").alias("x"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    # Buckets with the same members are compared once.
    once = mixed.groupBy("x", "n", "bytes", "most").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.col("most.label").alias("largest"), _blocks(F.col("n"), F.col("bytes")).alias("blocks"),
        _blocks(F.col("n") - F.col("most.n"), F.col("bytes") - F.col("most.bytes")).alias("rest_blocks"))
    members = shared.join(once, "bucket")
    key = F.xxhash64("id")
    of_all = members.select("bucket", "id", "label", F.lit(False).alias("rest"),
                            F.pmod(key, "blocks").alias("block"), _each("rest_blocks").alias("rest_block"))
    of_rest = members.where("label != largest").select(
        "bucket", "id", "label", F.lit(True).alias("rest"), _each("blocks").alias("block"),
        F.pmod(key, "rest_blocks").alias("rest_block"))
    return of_all.unionByName(of_rest).join(texts, "id").groupBy("bucket", "block", "rest_block").applyInArrow(
        _compare_blocks(width, percent), "id bigint, other bigint")


def _labelled(members: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """``members`` with ``label``, the smallest id that links join to ``column``."""
    if links.isEmpty():
        return members.withColumn("label", F.col(column))
    groups = connected_components(links, "id", "other").select(F.col("node").alias(column), "component")
    return members.join(groups, column, "left").withColumn("label", F.coalesce("component", column)).drop("component")


def sketch_duplicate_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (the size of its set),
    ``component_id`` (the smallest ``doc_id`` that links reach from it, its own
    included) and ``kept`` (whether that is its own).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    stand between ASCII white space, and A-Z count as a-z.  A text of fewer than
    ``width`` words is one run; null and texts without words have none and are
    linked with nothing, copies of them included, and so are rows without a
    ``doc_id``.  Repeated rows give repeated rows, an empty table none.
    """
    bands, rows = choose_bands(percent / 100)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    signed = stored(texts.mapInArrow(_sign(bands, rows, width), SIGNED), "sketches")
    classes = stored(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("k1", "k2").agg(
        F.min(F.struct("doc_id", "text_hash", "bytes")).alias("rep"), F.any_value("buckets").alias("buckets")
    ).select("k1", "k2", F.col("rep.doc_id").alias("id"), "rep.text_hash", "rep.bytes", "buckets"), "sketch-classes")

    members = classes.select("id", "bytes", F.explode("buckets").alias("bucket"))
    common = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    shared = stored(members.join(common, "bucket"), "sketch-buckets")
    compared = classes.join(shared.select("id").distinct(), "id").select(F.col("id").alias("doc_id"), "text_hash")
    # A small table could be broadcast here, but then a trial on one says nothing about a large one.
    texts = stored(texts.join(compared.hint("merge"), ["doc_id", "text_hash"]).select(F.col("doc_id").alias("id"), "text"), "sketch-texts")

    first = stored(links_to_first(shared, texts, width, percent), "sketch-links")
    grouped = stored(_labelled(classes.select("k1", "k2", "id"), first, "id"), "sketch-groups")
    labelled = shared.join(grouped.select("id", "label").distinct(), "id")
    second = stored(links_between_groups(labelled, texts, width, percent), "sketch-links")
    final = _labelled(grouped.withColumnRenamed("label", "group"), second, "group")
    found = signed.join(final.select("k1", "k2", "label"), ["k1", "k2"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("label")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
