"""Physical layouts of the push table, as ordinary Spark writes.

* monthly     one partition per yyyyMM of ``created_at``
* clustered   monthly, rows ordered by repo_name, actor_login, before; each
              file holds a contiguous key range (range partitioning)
* chunked     fixed-length time chunks aligned to the epoch
* skipping    ordered on the layout columns in small row groups, so Parquet
              min/max statistics skip blocks; a bloom filter on actor_login
* compressed  zstd column files, the near-unique hashes without dictionary

Writes range-partition on their leading keys instead of hash-partitioning
on the month: ``repartition('month')`` would put a whole month in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlog.functions.times import chunk_start, month_key

CLUSTER_KEYS = ["repo_name", "actor_login", "before"]
WEEK_SECONDS = 7 * 24 * 3600


def with_month(df: DataFrame) -> DataFrame:
    return df if "month" in df.columns else df.withColumn("month", month_key(F.col("created_at")))


def write_monthly(df: DataFrame, path: str, mode: str = "overwrite", max_records_per_file: int = 0) -> None:
    """Partition by month; each task holds a contiguous time range, so it
    writes files for few months."""
    out = with_month(df).repartitionByRange("month", "created_at").sortWithinPartitions("month")
    w = out.write.mode(mode).partitionBy("month")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def clustered(df: DataFrame) -> DataFrame:
    keys = ["month", *CLUSTER_KEYS]
    return with_month(df).repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, path: str, mode: str = "overwrite", max_records_per_file: int = 0) -> None:
    """Monthly partitions, rows sorted by repo, actor and before hash."""
    w = clustered(df).write.mode(mode).partitionBy("month")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def write_time_chunked(df: DataFrame, path: str, chunk_seconds: int = WEEK_SECONDS, mode: str = "overwrite") -> None:
    """One partition per fixed-length chunk of ``created_at``."""
    out = df.withColumn("chunk_start", chunk_start(F.col("created_at"), chunk_seconds))
    out.repartitionByRange("chunk_start", "created_at").sortWithinPartitions("chunk_start").write.mode(
        mode
    ).partitionBy("chunk_start").parquet(path)


#: Distinct values a row group's bloom filter is sized for (16 KB).
BLOOM_VALUES = 10_000
#: Rows sampled to find where the ranges of a column begin, and ranges per column (a power of two).
SAMPLED_ROWS = 20_000
RANGES = 64


def range_number(value: Column, starts: list) -> Column:
    """How many of the sorted ``starts`` a value reaches: a binary search,
    written as nested conditions (null: 0)."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value >= F.lit(starts[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(starts))


def curve_position(df: DataFrame, columns: list[str]) -> Column:
    """A row's place on a space-filling curve through ``columns``.

    Each column is cut into ranges with about equally many rows, found in a
    sample of bounded size, and the bits of the range numbers are interleaved.
    Rows close on the curve are close in every column, so blocks of them have
    narrow ranges in all columns, not just in the first.
    """
    share = min(1.0, SAMPLED_ROWS / max(1, df.count()))
    sample = df.select(*columns).sample(share, seed=1).limit(2 * SAMPLED_ROWS).collect()
    position = F.lit(0).cast("bigint")
    for place, column in enumerate(columns):
        values = sorted(r[column] for r in sample if r[column] is not None)
        starts = sorted({values[len(values) * i // RANGES] for i in range(1, RANGES)}) if values else []
        number = range_number(F.col(column), starts).cast("bigint")
        for bit in range(RANGES.bit_length() - 1):
            of_bit = F.shiftright(number, bit).bitwiseAND(F.lit(1).cast("bigint"))
            position = position.bitwiseOR(F.shiftleft(of_bit, bit * len(columns) + place))
    return position


def write_skipping(
    df: DataFrame,
    path: str,
    layout: list[str],
    block_bytes: int = 1 << 20,
    bloom_column: str | None = "actor_login",
    mode: str = "overwrite",
) -> None:
    """Ordered on ``layout`` in small row groups, so that per-block minimum and
    maximum skip most blocks for a filter on those columns: on one column by its
    values, on several along a space-filling curve through them.  An equality on
    ``bloom_column`` can also skip by bloom filter.  Rows are ordered by ``id``
    last, so that one frequent value spreads over tasks."""
    last = sorted({"id"} & set(df.columns) - set(layout))
    if len(layout) > 1:
        order = ["_curve", *layout, *last]
        df = df.withColumn("_curve", curve_position(df, layout))
    else:
        order = [*layout, *last]
    w = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("_curve")
        .write.mode(mode)
        .option("parquet.block.size", block_bytes)
        .option("parquet.page.size", min(block_bytes, 1 << 20))
    )
    if bloom_column:
        # Parquet writes no bloom filter for a dictionary-encoded column.
        w = w.option(f"parquet.bloom.filter.enabled#{bloom_column}", "true").option(
            f"parquet.enable.dictionary#{bloom_column}", "false").option(
            f"parquet.bloom.filter.expected.ndv#{bloom_column}", BLOOM_VALUES)
    w.parquet(path)


def write_compressed(df: DataFrame, path: str, codec: str = "zstd", mode: str = "overwrite") -> None:
    """Compressed column files; ``head`` and ``before`` without dictionary."""
    (
        df.write.mode(mode)
        .option("compression", codec)
        .option("parquet.enable.dictionary#head", "false")
        .option("parquet.enable.dictionary#before", "false")
        .parquet(path)
    )
