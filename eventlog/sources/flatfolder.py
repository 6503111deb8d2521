"""Folders of gzip CSV files: which files there are, whether they read, and their lines."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE = 1 << 20


def path_below(spark: SparkSession, folder: str, file: Column) -> Column:
    """The path of ``file`` (a URI) below ``folder``, with '/' between parts."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    # ``url_decode`` would read a plus sign as a space.
    plain = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    return F.substring(plain, F.locate(base, plain) + len(base), F.length(plain))


def _unpacks(content: pa.Buffer) -> bool:
    """Whether gzip data is whole: all its members end, with matching checksums."""
    data = memoryview(content)
    while len(data):
        unpack = zlib.decompressobj(wbits=31)
        try:
            while len(data) and not unpack.eof:
                unpack.decompress(data[:PIECE])
                used = min(PIECE, len(data)) - len(unpack.unused_data)
                data = data[used:]
        except zlib.error:
            return False
        if not unpack.eof:
            return False
    return True


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        readable = [_unpacks(content.as_buffer()) for content in batch.column("content")]
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(readable, pa.bool_())], names=["path", "readable"])


def list_gzip_files(spark: SparkSession, folder: str, pattern: str = "*.csv.gz") -> DataFrame:
    """``(path, readable)`` of the files below ``folder``, at any depth, whose
    name fits ``pattern``.  Every file is unpacked once, piece by piece, since
    Spark would load a damaged one up to the damage; one file must fit in memory
    packed."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(folder)
    checked = found.select(F.col("_metadata.file_path").alias("path"), "content").mapInArrow(_check, "path string, readable boolean")
    return checked.select(path_below(spark, folder, F.col("path")).alias("path"), "readable")


def read_gzip_lines(spark: SparkSession, folder: str, pattern: str = "*.csv.gz") -> DataFrame:
    """``(path, line)`` of the same files; lines end in LF or CR LF.  Damaged
    files give some of their lines: leave them out by :func:`list_gzip_files`."""
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).option(
        "lineSep", "\n").option("ignoreCorruptFiles", "true").text(folder)
    return text.select(path_below(spark, folder, F.col("_metadata.file_path")).alias("path"),
                       F.regexp_replace("value", r"\r\z", "").alias("line"))
