"""Hourly archives read straight from a web host.

A Spark Python data source: the driver only splits the list of archive
names into input partitions; every executor task downloads its own
archives, gunzips them as a stream and yields ``(archive, line)`` rows.  A
reply other than 200 fails the task (and so the job) rather than silently
losing an hour.  When a local folder holds archives it is read instead, as
ordinary text files.
"""

from __future__ import annotations

import gzip
import io
import json
import os
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from eventlog.sources.archives import read_archive_files

SOURCE_NAME = "eventlog_archives"


class _Archives(InputPartition):
    def __init__(self, names: list[str]):
        self.names = names


def open_archive(url: str, timeout: float = 120.0):
    """Open one archive URL; raise unless the reply is a success."""
    resp = urllib.request.urlopen(url, timeout=timeout)
    status = getattr(resp, "status", None)
    if status not in (None, 200):
        resp.close()
        raise OSError(f"{url}: HTTP {status}")
    return resp


def archive_lines(url: str, name: str) -> Iterator[tuple[str, str]]:
    """``(name, line)`` for every line of one archive, terminators removed."""
    with open_archive(url) as resp:
        raw = gzip.GzipFile(fileobj=resp) if name.endswith(".gz") else resp
        text = io.TextIOWrapper(raw, encoding="utf-8", newline="\n")
        for line in text:
            yield name, line[:-1] if line.endswith("\n") else line


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base_url = options["base_url"].rstrip("/")
        self.names = json.loads(options["names"])
        self.per_task = int(options.get("archives_per_task", "24"))

    def partitions(self):
        n = self.per_task
        return [_Archives(self.names[i:i + n]) for i in range(0, len(self.names), n)]

    def read(self, partition: _Archives):
        for name in partition.names:
            yield from archive_lines(f"{self.base_url}/{name}", name)


class ArchiveSource(DataSource):
    """``spark.read.format('eventlog_archives')`` with options ``base_url``,
    ``names`` (a JSON list of archive names) and ``archives_per_task``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "archive string, line string"

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options)


def _local_files(folder: str | None) -> list[str]:
    if not folder or not os.path.isdir(folder):
        return []
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".json.gz") or f.endswith(".json"))


def read_remote_archives(
    spark: SparkSession, base_url: str, archives: list[str], local_dir: str | None = None, archives_per_task: int = 24
) -> DataFrame:
    """Archive lines ``(archive, line)`` of the named hourly archives.

    A non-empty ``local_dir`` takes precedence over the host.  Otherwise
    each task fetches ``archives_per_task`` archives from ``base_url``
    (http, https or file URLs).
    """
    local = _local_files(local_dir)
    if local:
        return read_archive_files(spark, local)
    spark.dataSource.register(ArchiveSource)
    return (
        spark.read.format(SOURCE_NAME)
        .option("base_url", base_url)
        .option("names", json.dumps(list(archives)))
        .option("archives_per_task", str(archives_per_task))
        .load()
    )
