"""Custom operators against brute force on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlog.operators.sessions import longest_streaks, sessionize
from eventlog.operators.topk import frequent_keys, top_k_per_group

BASE = dt.datetime(2016, 3, 1, 22, 0)
EVENTS = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 8 * 60)), min_size=1, max_size=40)


def _sessions(events, gap_minutes=30):
    out = set()
    by_key = {}
    for k, m in events:
        by_key.setdefault(k, []).append(m)
    for k, mins in by_key.items():
        mins.sort()
        start = prev = mins[0]
        count = 1
        for m in mins[1:]:
            if m - prev > gap_minutes:
                out.add((k, start, prev, count))
                start, count = m, 0
            prev = m
            count += 1
        out.add((k, start, prev, count))
    return out


@settings(max_examples=15, deadline=None)
@given(events=EVENTS)
def test_sessions_match_brute_force(spark, events):
    rows = [(k, BASE + dt.timedelta(minutes=m)) for k, m in events]
    df = spark.createDataFrame(rows, "k int, ts timestamp")
    s = sessionize(df, "k", "ts", 30 * 60).groupBy("k", "session_start_us").agg(
        F.min("ts").alias("a"), F.max("ts").alias("b"), F.count(F.lit(1)).alias("n"))
    got = {(r.k, int((r.a - BASE).total_seconds() // 60), int((r.b - BASE).total_seconds() // 60), r.n)
           for r in s.collect()}
    assert got == _sessions(events)


DAYS = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(days=DAYS)
def test_streaks_match_brute_force(spark, days):
    base = dt.date(2015, 12, 20)
    df = spark.createDataFrame([(k, base + dt.timedelta(days=d)) for k, d in days], "k int, day date")
    got = {(r.k, r.active_days, r.longest_streak, (r.streak_start - base).days)
           for r in longest_streaks(df, "k", "day").collect()}
    want = set()
    for k in {k for k, _ in days}:
        ds = sorted({d for kk, d in days if kk == k})
        best_len, best_start, run_start, run_len = 0, None, ds[0], 0
        prev = None
        for d in ds:
            if prev is not None and d == prev + 1:
                run_len += 1
            else:
                run_start, run_len = d, 1
            if run_len > best_len:
                best_len, best_start = run_len, run_start
            prev = d
        want.add((k, len(ds), best_len, best_start))
    assert got == want


ROWS = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(list("abcdefgh")), st.integers(0, 4)),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, k=st.integers(1, 4))
def test_top_k_per_group_matches_sort(spark, rows, k):
    df = spark.createDataFrame(rows, "g int, name string, cnt int")
    out = top_k_per_group(df, ["g"], [F.col("cnt").desc(), F.col("name").asc()], k, salt_buckets=3)
    got = sorted((r.g, r.rank, r.name, r.cnt) for r in out.collect())
    want = []
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_frequent_keys_rule_out_most_of_the_rest(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 100 < 3, F.col("id") % 100).otherwise(F.col("id")).alias("key"))
    likely = frequent_keys(rows, "key", 3, buckets=4096)
    best = likely.groupBy("key").count().orderBy(F.col("count").desc(), "key").limit(3).collect()
    assert [tuple(r) for r in best] == [(0, 2000), (1, 2000), (2, 2000)]
    assert likely.select("key").distinct().count() < 1000
    few = rows.where("key < 5").distinct()
    assert frequent_keys(few, "key", 30).count() == few.count()
