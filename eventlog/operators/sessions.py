"""Activity sessions and day streaks per account, safe for hot accounts.

One bot account may hold a large share of all pushes.  A window over all of
an account's events would put that whole account in one task, so events are
windowed inside (account, hour) buckets, and only small per-bucket summaries
(bounded by the calendar, not by the data) are windowed across buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Give every event a ``session_start``: the time of the first event of its
    session.  A session breaks where an event comes more than ``gap_seconds``
    after the previous event of the same key; a gap of exactly
    ``gap_seconds`` continues it.  Events with equal times stay together.
    """
    secs = F.unix_micros(F.col(ts))
    ev = events.withColumn("_us", secs).withColumn("_bucket", F.floor(F.col("_us") / (bucket_seconds * 1_000_000)))
    gap_us = gap_seconds * 1_000_000

    # Inside each (key, bucket): the previous event, and whether a gap opens
    # before this event (the first event of a bucket is decided later).
    w_in = Window.partitionBy(key, "_bucket").orderBy("_us")
    ev = ev.withColumn("_prev", F.lag("_us").over(w_in))
    inner_start = F.when(F.col("_us") - F.col("_prev") > gap_us, F.col("_us"))
    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_run_start", F.max(inner_start).over(w_run))

    # One row per (key, bucket): first and last time and the last inner
    # start.  A window over these rows (bounded by the calendar, not by the
    # data) decides whether each bucket's first event starts a session and
    # which start carries into buckets that have none of their own.
    buckets = ev.groupBy(key, "_bucket").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max(inner_start).alias("_inner")
    )
    w_b = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(w_b)
    first_starts = prev_last.isNull() | (F.col("_first") - prev_last > gap_us)
    buckets = buckets.withColumn("_head", F.when(first_starts, F.col("_first")))
    buckets = buckets.withColumn("_bmax", F.coalesce(F.col("_inner"), F.col("_head")))
    w_carry = w_b.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_carry", F.coalesce(F.col("_head"), F.max("_bmax").over(w_carry)))
    ev = ev.join(buckets.select(key, "_bucket", "_carry"), [key, "_bucket"])

    # Latest start at or before the event: inside the bucket if one opened
    # there before it, else the start carried into the bucket.
    session = F.coalesce(F.col("_run_start"), F.col("_carry"))
    return ev.withColumn("session_start_us", session).drop("_us", "_bucket", "_prev", "_run_start", "_carry")


def longest_streaks(active: DataFrame, key: str, day: str) -> DataFrame:
    """Per key over distinct active dates: active day count, longest run of
    consecutive dates and that run's first date (earliest among equals).

    Gaps-and-islands: ``day - row_number`` is constant along a run.  The
    window holds one row per active date of a key, so its size is bounded
    by the calendar whatever the data volume.
    """
    days = active.select(key, day).distinct()
    w = Window.partitionBy(key).orderBy(day)
    islands = days.withColumn("_grp", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    runs = islands.groupBy(key, "_grp").agg(F.count(F.lit(1)).alias("_len"), F.min(day).alias("_start"))
    best = runs.groupBy(key).agg(
        F.sum("_len").alias("active_days"),
        F.max(F.struct(F.col("_len"), F.datediff(F.lit("9999-12-31").cast("date"), F.col("_start")).alias("_neg"),
                       F.col("_start"))).alias("_b"),
    )
    return best.select(
        key,
        F.col("active_days").cast("bigint").alias("active_days"),
        F.col("_b._len").cast("int").alias("longest_streak"),
        F.col("_b._start").alias("streak_start"),
    )
