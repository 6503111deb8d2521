"""WARC archives: write pages as records, read records back as chunk rows.

A payload equal to an earlier one is written as a revisit of it.  Payloads are
written and read a chunk at a time; the reader gives rows of record and chunk
number that carry the size and digest so far, so that no record has to fit in
memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlog.session import work_path

CHUNK_BYTES = 1 << 18
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
CHUNKS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int64()),
                    ("data", pa.binary()), ("bytes", pa.int64()), ("digest", pa.string()), ("last", pa.bool_())])
CHUNK_COLUMNS = ("page_id bigint, record_type string, refers_to bigint, chunk bigint, data binary, bytes bigint, "
                 "digest string, last boolean")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _write_record(out, page_id: int | None, url: str, payload: memoryview, first: int | None) -> None:
    digest = hashlib.sha1()
    for low in range(0, len(payload), CHUNK_BYTES):
        digest.update(payload[low : low + CHUNK_BYTES])
    kind, body = ("response", payload) if first is None else ("revisit", payload[:0])
    head = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join(url.split()), "WARC-Payload-Digest": "sha1:" + base32(digest.digest()),
        "X-Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP_HEAD) + len(body),
    }
    if first is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{first}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:
        member.write(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + HTTP_HEAD)
        for low in range(0, len(body), CHUNK_BYTES):
            member.write(body[low : low + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzip archives under
    the folder ``path``; returns the archives with their number of records.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest ``page_id`` is written and the others refer to it.  A null page
    is empty.  Each task writes files under names of its own and only those
    of finished tasks are listed, so a repeated task does no harm.
    """
    spark = pages.sparkSession
    full = pages.select(F.col("page_id").cast("bigint"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    equal = full.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    refers = F.when(F.col("page_id").isNull() | (F.col("first") < F.col("page_id")), F.col("first"))
    records = full.join(equal, "digest", "left").select("page_id", "url", "html", refers.alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, first in zip(*batch.columns):
                    _write_record(out, page_id.as_py(), url.as_py(), memoryview(html.as_buffer()), first.as_py())
                    count += 1
        yield pa.RecordBatch.from_pydict({"archive": [f"{path}/{name}"], "records": [count]})

    listing = work_path(spark, "warc-listing")
    records.mapInArrow(write, "archive string, records bigint").write.parquet(listing)
    return spark.read.schema("archive string, records bigint").parquet(listing).where("records > 0")


def _chunks(source) -> Iterator[tuple]:
    """The rows of one open archive."""
    number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    while source.readline():
        head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(source.readline, b"\r\n"))
        left = int(head["Content-Length"]) - len(HTTP_HEAD)
        source.read(len(HTTP_HEAD))
        who = number(head["WARC-Record-ID"]), head["WARC-Type"], number(head.get("WARC-Refers-To"))
        if who[1] == "revisit":
            yield *who, 0, b"", int(head["X-Payload-Length"]), head["WARC-Payload-Digest"][5:], True
        else:
            digest, size, chunk = hashlib.sha1(), 0, 0
            while left or not chunk:
                data = source.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError(f"record {who[0]} ends early")
                digest.update(data)
                left, size = left - len(data), size + len(data)
                yield *who, chunk, data, size, base32(digest.digest()), not left
                chunk += 1
        source.read(4)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the files named in column ``archive``, in chunks of at
    most :data:`CHUNK_BYTES`: ``page_id``, ``record_type``, ``refers_to``,
    ``chunk``, ``data``, and the ``bytes`` and SHA-1 ``digest`` up to and
    with this chunk; the ``last`` has those of the payload.  A revisit has one
    chunk without data, but with the payload's size and digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, file = fs.FileSystem.from_uri(archive)
                rows, size = [], 0
                with store.open_input_stream(file, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    for row in _chunks(source):
                        rows.append(row)
                        size += len(row[4]) + 200
                        if size > 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist([dict(zip(CHUNKS.names, r)) for r in rows], CHUNKS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(CHUNKS.names, r)) for r in rows], CHUNKS)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, CHUNK_COLUMNS)
