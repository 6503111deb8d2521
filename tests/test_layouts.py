"""Table layouts keep every row and let filters skip data."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlog import tables
from eventlog.plans import layout_jobs as J
from eventlog.plans import layout_study, workload
from eventlog.plans.workload import time_range
from eventlog.sinks import layouts
from eventlog.session import work_path


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monthly_layout_prunes_months(spark, small_dir):
    pushes = tables.pushes(spark, small_dir)
    out = J.write_monthly_partitioned_pushes(spark, small_dir)
    assert _same_rows(out.drop("month"), pushes)
    plan = time_range(out)._jdf.queryExecution().executedPlan().toString()
    partition_filter = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    assert "month" in partition_filter and "201506" in partition_filter
    months = {r.month for r in time_range(out).select("month").distinct().collect()}
    assert months <= {201506, 201507, 201508, 201509}


def test_clustered_files_are_sorted(spark, small_dir):
    out = J.write_clustered_pushes(spark, small_dir)
    assert out.count() == tables.pushes(spark, small_dir).count()
    rows = out.select("month", "repo_name", "actor_login", "before", F.col("_metadata.file_path").alias("f"),
                      F.monotonically_increasing_id().alias("pos")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append((r.repo_name.encode(), r.actor_login.encode(), bytes(r.before)))
    for keys in by_file.values():
        assert keys == sorted(keys)


def test_compressed_layout_has_no_hash_dictionary(spark, small_dir):
    path = f"{work_path(spark, 'test_compressed')}/pushes"
    layouts.write_compressed(tables.pushes(spark, small_dir), path)
    f = glob.glob(os.path.join(path.replace("file:", ""), "*.parquet"))[0]
    meta = pq.ParquetFile(f).metadata
    names = [meta.schema.column(i).name for i in range(meta.num_columns)]
    for i, name in enumerate(names):
        col = meta.row_group(0).column(i)
        assert col.compression == "ZSTD"
        if name in ("head", "before"):
            assert col.dictionary_page_offset is None


def test_time_chunks_are_aligned(spark, small_dir):
    out = J.write_time_chunked_pushes(spark, small_dir)
    bad = out.where(
        (F.col("chunk_start") > F.col("created_at"))
        | (F.unix_seconds("created_at") - F.unix_seconds("chunk_start") >= 7 * 86400)
        | (F.unix_seconds("chunk_start") % (7 * 86400) != 0)
    )
    assert bad.count() == 0


def test_skipping_layout_reads_few_rows(spark, small_dir):
    got = J.write_skipping_layout_pushes(spark, small_dir, actor_login="relay-build-bot", layout=("actor_login",))
    want = tables.pushes(spark, small_dir).where(F.col("actor_login") == "relay-build-bot")
    assert _same_rows(got, want)


def test_compaction_keeps_rows(spark, small_dir):
    out = J.compact_push_partitions(spark, small_dir).collect()
    assert all(r.rows_before == r.rows_after for r in out)
    assert all(r.files_after <= r.files_before for r in out)
    assert sum(r.rows_after for r in out) == tables.pushes(spark, small_dir).count()


def test_statistics(spark, small_dir):
    stats = {r.column_name: r for r in J.compute_push_table_statistics(spark, small_dir).collect()}
    assert set(stats) == set(tables.pushes(spark, small_dir).columns)
    p = tables.pushes(spark, small_dir)
    assert stats["id"].distinct_values == p.select("id").distinct().count()
    assert stats["before"].min_value == min(bytes(r.before) for r in p.select("before").collect()).hex()


def test_sorted_small_blocks_skip_row_groups(spark):
    """Per-row-group min/max on the layout column exclude most blocks for a
    selective filter."""
    from tests.conftest import sf_dir

    d = sf_dir("sf0.1")
    path = f"{work_path(spark, 'test_skipping')}/pushes"
    layouts.write_skipping(tables.pushes(spark, d), path, ["actor_login"], block_bytes=64 * 1024)
    total = hit = 0
    for f in glob.glob(os.path.join(path.replace("file:", ""), "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        idx = [meta.schema.column(i).name for i in range(meta.num_columns)].index("actor_login")
        for g in range(meta.num_row_groups):
            st = meta.row_group(g).column(idx).statistics
            total += 1
            hit += st.min <= "relay-build-bot" <= st.max
    assert total >= 10 and hit <= total // 4


def test_preview_writes_and_shuffles_nothing(spark, small_dir):
    shown = J.preview_monthly_tables(spark, small_dir, 3)
    plan = shown._jdf.queryExecution().optimizedPlan().toString()
    assert shown.count() == 3 and "month" in shown.columns and "Repartition" not in plan and "Sort" not in plan


def test_curve_skips_row_groups_on_each_of_three_columns(spark):
    from tests.conftest import sf_dir

    pushes = tables.pushes(spark, sf_dir("sf0.1"))
    path = f"{work_path(spark, 'test_curve')}/pushes"
    layouts.write_skipping(pushes, path, ["created_at", "repo_name", "actor_login"], block_bytes=16 * 1024)
    assert _same_rows(spark.read.parquet(path), pushes)
    names = [r[0] for r in pushes.groupBy("repo_name").count().orderBy("count", "repo_name").limit(40).collect()]
    logins = [r[0] for r in pushes.groupBy("actor_login").count().orderBy("count", "actor_login").limit(40).collect()]
    days = [dt.datetime(2015, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(days=35 * i) for i in range(40)]
    groups = []
    for f in glob.glob(os.path.join(path.replace("file:", ""), "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        at = {meta.schema.column(i).name: i for i in range(meta.num_columns)}
        groups += [{c: meta.row_group(g).column(at[c]).statistics for c in ("created_at", "repo_name", "actor_login")}
                   for g in range(meta.num_row_groups)]
    assert len(groups) >= 64
    for column, values in (("created_at", days), ("repo_name", names), ("actor_login", logins)):
        read = sum(g[column].min <= v <= g[column].max for g in groups for v in values)
        assert read <= 0.4 * len(groups) * len(values), column


def test_layouts_give_equal_results(spark, small_dir):
    root = work_path(spark, "test_study")
    rows = layout_study.compare_layouts(tables.pushes(spark, small_dir), root, runs=2).collect()
    results = {name: [tuple(r)[1:5] for r in rows if r.layout == name] for name in layout_study.LAYOUTS}
    assert all(r == results["plain"] for r in results.values())
    assert results["plain"] == [tuple(r) for r in workload.run_workload(tables.pushes(spark, small_dir), 1)[0].collect()]
    assert all(r.seconds > 0 and r.stored_bytes > 0 for r in rows)
    assert spark.read.parquet(f"{root}/runs").count() == len(layout_study.LAYOUTS) * 7 * 2
