"""Deleting, upserting and loading again: stored tables that change."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from eventlog import tables
from eventlog.plans import archive_jobs, layout_jobs, refresh_jobs
from eventlog.session import work_path
from eventlog.sinks import changes


def contents(df):
    return sorted(map(repr, df.collect()))


def stored_files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}


@pytest.mark.parametrize("actors", [[18200003, 18200003, -5], []])
def test_deleting_accounts_rewrites_only_their_months(spark, tiny_dir, actors):
    path = layout_jobs.monthly_table(spark, tiny_dir)
    before, old = spark.read.parquet(path).collect(), stored_files(path)
    for run in range(2):
        report = layout_jobs.delete_accounts(spark, path, actors).collect()
        gone = [r for r in before if r.actor_id in actors] if run == 0 else []
        assert {r.month: r.rows_deleted for r in report if r.rows_deleted} == {
            m: sum(r.month == m for r in gone) for m in {r.month for r in gone}}
        assert all(r.rows_after == r.rows_before - r.rows_deleted for r in report)
        assert contents(spark.read.parquet(path)) == sorted(repr(r) for r in before if r.actor_id not in actors)
    kept = stored_files(path)
    touched = {str(r.month) for r in before if r.actor_id in actors}
    assert {f for f in old if f not in kept} == {f for f in old if os.path.dirname(f)[-6:] in touched}
    assert all(kept[f] == old[f] for f in old if f in kept)


def test_deleting_all_rows_of_a_month(spark):
    path = f"{work_path(spark, 'delete-test')}/t"
    rows = [(1, 7, 201501), (2, 8, 201502), (3, None, 201502), (4, 7, 201502)]
    spark.createDataFrame(rows, "id bigint, actor_id bigint, month int").write.partitionBy("month").parquet(path)
    report = changes.delete_rows(spark, path, F.col("actor_id").isin(7))
    assert sorted(map(tuple, report.collect())) == [(201501, 1, 1, 0), (201502, 3, 1, 2)]
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [2, 3]


def test_upserts_in_any_order_give_one_table(spark):
    rng = random.Random(1)
    # Made-up copies: a lower rank wins, wherever it is stored.
    rows = [(i, rng.randrange(10**6), 201501 + rng.randrange(3)) for i in range(40) for _ in range(3)]
    want = sorted(min((r for r in rows if r[0] == i), key=lambda r: r[1]) for i in range(40))
    for seed in range(3):
        path = f"{work_path(spark, 'upsert-test')}/t"
        order = random.Random(seed).sample(rows, len(rows))
        for part in (order[:50], order[50:90], order[50:90], order[90:]):
            best = {r[0]: min(x for x in part if x[0] == r[0]) for r in part}
            best = {i: min((x for x in part if x[0] == i), key=lambda r: r[1]) for i in best}
            changes.upsert_by_id(spark.createDataFrame(list(best.values()), "id bigint, rank bigint, month int"), path, F.col("rank"), "month")
            assert spark.read.parquet(path).groupBy("id").count().where("count > 1").isEmpty()
        assert sorted(map(tuple, spark.read.parquet(path).select("id", "rank", "month").collect())) == want


def test_loads_in_any_order_and_cut_off_give_one_table(spark, tiny_dir, monkeypatch):
    lines = tables.event_lines(spark, tiny_dir)
    # Besides, the same event in two archives: the earlier hour wins, though its name sorts later.
    line = lines.where("line LIKE '%PushEvent%'").join(archive_jobs.events(spark, tiny_dir).select("line"), "line").first()["line"]
    other = line.replace('"actor"', '"more":1,"actor"', 1)
    made_up = spark.createDataFrame([("2014-01-01-10.json.gz", line), ("2014-01-01-9.json.gz", other)], "archive string, line string")
    lines = lines.select("archive", "line").unionByName(made_up)
    stored = f"{work_path(spark, 'refresh-test')}/lines"
    lines.write.parquet(stored)
    lines = spark.read.parquet(stored)

    once = work_path(spark, "refresh-test")
    assert refresh_jobs.refresh_pushes(lines, once) == lines.select("archive").distinct().count()
    want = contents(refresh_jobs.refreshed_pushes(spark, once))
    assert any("2014-01-01-9." in r for r in want) and not any("2014-01-01-10." in r for r in want)
    pushes = archive_jobs.flatten.flatten_pushes(archive_jobs.good_events(archive_jobs.parse_event_lines(lines)), ("archive",))
    good = pushes.where(r"head RLIKE '^[0-9a-fA-F]{40}\\z' AND before RLIKE '^[0-9a-fA-F]{40}\\z'")
    assert len(want) == good.select("id").distinct().count()

    parts = work_path(spark, "refresh-test")
    share = F.pmod(F.xxhash64("archive"), F.lit(3))
    assert refresh_jobs.refresh_pushes(lines.where(share == 2), parts)
    append = changes._append

    def cut_off(*args):
        raise InterruptedError

    monkeypatch.setattr(changes, "_append", cut_off)
    with pytest.raises(InterruptedError):
        refresh_jobs.refresh_pushes(lines.where(share >= 1), parts)
    monkeypatch.setattr(changes, "_append", append)
    assert refresh_jobs.refresh_pushes(lines.where(share >= 1), parts)
    assert refresh_jobs.refresh_pushes(lines, parts)
    old = stored_files(f"{parts}/pushes")
    assert refresh_jobs.refresh_pushes(lines, parts) == 0 and stored_files(f"{parts}/pushes") == old
    assert contents(refresh_jobs.refreshed_pushes(spark, parts)) == want
    rejects = lambda root: contents(spark.read.parquet(f"{root}/rejects").drop("load"))
    assert rejects(parts) == rejects(once)
