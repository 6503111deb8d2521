"""Materialise token sequences in training order.

The token ids of each text are cut into sequences of fixed length.  A keyed Feistel permutation
gives each sequence its own slot in the training order; a run of slots is a
shard, one file of records of fixed size.  The reader of slot ``s`` seeks to a
computed offset, reads on from there, and can resume at any slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog.llm import hashing
from eventlog.llm.columns import bind, stored

#: Not a token's id: it ends a text.  Stored with all bits set.
END = -1
LENGTH = 1024
#: A record: ``doc_id`` in 8 bytes, the tokens in ``width`` bytes each, a line feed.
HEAD = 8
#: How tokens are stored, by ``width``.
STORED = {2: np.dtype("<u2"), 4: np.dtype("<i4")}
SHARD = 8192
ROUNDS = 4
#: Runs in which the shards are written, at most.
PASSES = 4
#: Removes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0 to n-1 chosen by ``key``.

    The Feistel network permutes the next power of four; results of ``n`` or
    more go through it again until they fall below (cycle-walking).
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        value = out[walking]
        left, right = value >> half, value & low
        for turn in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
            left, right = right, left ^ (hashing.mix(right + salt) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def write_in_training_order(
    docs: DataFrame, path: str, key: int = 0, width: int = 4, encode: Callable[..., DataFrame] | None = None,
) -> int:
    """Write the token ids of ``docs`` to shards under ``path``; returns the number of sequences.

    ``docs`` has ``doc_id`` and the integer array ``ids``.  Its sequences are
    stored once, compressed and with their numbers, so that later steps agree on them
    however the cluster changes in between.  Each text ends with
    one :data:`END` token, which also fills its last sequence; null ``ids`` are
    an empty text.  A null ``doc_id`` is written as -1.  With a ``width`` of 2
    bytes a token, ids go up to 65,534; one that does not fit is an error.

    With ``encode``, ``docs`` has other columns in place of ``ids``: ``encode(docs, then=(step, schema))``
    adds ``ids`` without nulls and runs ``step`` on the result in the same Python process.

    The shards are written in up to :data:`PASSES` runs, so that only a part of
    the sequences lies in shuffle files at a time.  A write that fails can leave
    the shards of earlier runs under ``path``.
    """
    spark = docs.sparkSession
    limit = np.iinfo(STORED[width]).max + (width == 4)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's sequences, numbered from 0 on.  Neighbours in training order
        have little in common, so each is compressed alone."""
        pack = zstandard.ZstdCompressor(level=1).compress
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            lists = batch.column("ids")
            tokens, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64)
            if len(tokens) and not 0 <= tokens.min() <= tokens.max() < limit:
                raise ValueError(f"token ids from {tokens.min()} to {tokens.max()} do not fit {width} bytes")
            bounds -= bounds[0]
            counts = np.diff(bounds) // LENGTH + 1
            text_of = np.repeat(np.arange(len(batch)), counts)
            nth = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
            begins = bounds[text_of] + nth * LENGTH
            stops = np.minimum(begins + LENGTH, bounds[text_of + 1])
            doc_ids = batch.column("doc_id").to_numpy()[text_of]
            raw = tokens.astype(STORED[width]).tobytes()
            records = [pack(int(i).to_bytes(HEAD, "little", signed=True) + raw[a:b])
                       for i, a, b in zip(doc_ids, begins * width, stops * width)]
            numbers = before + np.arange(len(records))
            before += len(records)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(records), part)), pa.array(numbers), pa.array(records, pa.binary())], ["part", "number", "record"])

    schema = "part bigint, number bigint, record binary"
    texts = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)))
    if encode is None:
        ids = F.coalesce("ids", F.array().cast(docs.schema["ids"].dataType)).cast("array<int>").alias("ids")
        numbered = texts.select("doc_id", ids).mapInArrow(cut, schema)
    else:
        numbered = encode(texts, then=(cut, schema))
    sequences = stored(numbered, "numbered-sequences")
    counts = sequences.groupBy("part").agg((F.max("number") + 1).alias("n")).collect()
    offset, total = np.zeros(max((r["part"] for r in counts), default=0) + 1, np.int64), 0  # one number for each task
    for row in sorted(counts):
        offset[row["part"]], total = total, total + row["n"]

    @F.arrow_udf("bigint")
    def slot_of(part: pa.Array, number: pa.Array) -> pa.Array:
        return pa.array(permute(offset[part.to_numpy()] + number.to_numpy(), total, key))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            records = [unpacked(r.as_buffer()).ljust(HEAD + LENGTH * width, b"\xff") for r in batch.column("record")]
            yield pa.RecordBatch.from_arrays([batch.column("slot"), pa.array(records, pa.binary())], ["slot", "record"])

    # Only the numbers go through Python for this, not the records.  Filters on
    # an exploded column stay above it, so the function runs once a row.
    placed = sequences.select(F.explode(F.array(slot_of("part", "number"))).alias("slot"), "record")
    shards = max(1, -(-total // SHARD))
    step = -(-shards // PASSES)
    cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        for first in range(0, shards, step):
            # Records are padded only after the shuffle.
            records = placed.where((F.col("slot") >= first * SHARD) & (F.col("slot") < (first + step) * SHARD)).repartition(
                F.floor(F.col("slot") / SHARD)).mapInArrow(unpack, "slot bigint, record binary").withColumn(
                "shard", F.floor(F.col("slot") / SHARD))
            # The text writer puts out a string's bytes as they are, and a line feed.
            records.sortWithinPartitions("shard", "slot").select("shard", F.col("record").cast("string").alias("value")).write.mode(
                "append" if first else "errorifexists").partitionBy("shard").text(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
    return total


def _digests(tokens: np.ndarray) -> list[pa.Array]:
    """The number of tokens in each row, and the digest of their decimal ids joined by a space."""
    real = tokens != END
    counts, ids = real.sum(axis=1), tokens[real]
    different = int(ids.max(initial=0)) + 1
    if different < len(ids):  # write each number once
        decimals = pa.array(np.arange(different)).cast(pa.string()).take(pa.array(ids))
    else:
        decimals = pa.array(ids).cast(pa.string())
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), decimals), " ")
    return [pa.array(counts), pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts])]


def read_in_training_order(spark: SparkSession, path: str, start: int = 0, width: int = 4, digests: bool = False) -> DataFrame:
    """Rows of ``slot``, ``doc_id`` and the integer array ``tokens`` from slot
    ``start`` on; ``width`` is the one they were written with.

    With ``digests``, ``n_tokens`` and ``tokens_sha256`` stand in place of ``tokens``:
    the number of tokens before the end, and the digest of their decimal ids joined by a space.
    """
    shards = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path)
    if "shard" not in shards.columns:  # nothing was written
        shards = shards.withColumn("shard", F.lit(0))
    size = HEAD + LENGTH * width
    # Shards are cut before they go to Python: it gets many rows at a time, and
    # would hold several whole files.
    cut = bind(F.col("content"), lambda content: F.transform(
        F.sequence(F.lit(0), (F.octet_length(content) / (size + 1)).cast("int") - 1),
        lambda nth: F.substring(content, nth * (size + 1) + 1, F.lit(size))))
    records = shards.where((F.col("shard") >= start // SHARD) & (F.col("length") > 0)).select(
        "shard", F.posexplode(cut).alias("nth", "record")).select(
        (F.col("shard").cast("bigint") * SHARD + F.col("nth")).alias("slot"), "record").where(F.col("slot") >= start)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(r.as_buffer() for r in batch.column("record")), np.uint8).reshape(-1, size)
            ids = np.ascontiguousarray(rows[:, :HEAD]).view(np.int64)[:, 0]
            tokens = np.ascontiguousarray(rows[:, HEAD:]).view(STORED[width]).astype(np.int32)
            if width == 2:
                tokens[tokens == 0xFFFF] = END
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * LENGTH)
            columns = _digests(tokens) if digests else [pa.ListArray.from_arrays(ends, pa.array(tokens.ravel()))]
            yield pa.RecordBatch.from_arrays([batch.column("slot"), pa.array(ids), *columns], names)

    kinds = {"n_tokens": "bigint", "tokens_sha256": "string"} if digests else {"tokens": "array<int>"}
    kinds = {"slot": "bigint", "doc_id": "bigint"} | kinds
    names = list(kinds)
    return records.mapInArrow(unpack, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
