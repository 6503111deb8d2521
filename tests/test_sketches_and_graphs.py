"""Approximate answers within their bounds; graph jobs against brute force."""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import functions as F

from eventlog import tables
from eventlog.functions.times import month_key
from eventlog.operators.graph import connected_components, root_depths
from eventlog.plans import graph_jobs, sketch_jobs
from eventlog.session import work_path


def test_distinct_estimates(spark, small_dir):
    p = tables.pushes(spark, small_dir)
    exact = {r.month: r.n for r in p.groupBy(month_key(F.col("created_at")).alias("month"))
             .agg(F.countDistinct("actor_id").alias("n")).collect()}
    for r in sketch_jobs.approx_distinct_pushers_per_month(spark, small_dir).collect():
        assert abs(r.actors - exact[r.month]) <= 0.05 * exact[r.month]
    n = p.select("before").distinct().count()
    est = sketch_jobs.approx_distinct_before_hashes(spark, small_dir).first().distinct_before
    assert abs(est - n) <= 0.02 * n


def test_heavy_hitters(spark, small_dir):
    p = tables.pushes(spark, small_dir)
    total = p.count()
    share = {r.repo_name: r.c / total for r in p.groupBy("repo_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.repo_name: r.share for r in sketch_jobs.approx_heavy_hitter_repos(spark, small_dir).collect()}
    assert {k for k, v in share.items() if v >= 0.01} <= set(got)
    assert all(share[k] >= 0.009 and abs(v - share[k]) <= 0.001 for k, v in got.items())


def test_quantile_ranks(spark, small_dir):
    p = tables.pushes(spark, small_dir).where(F.col("size").isNotNull())
    sizes = defaultdict(list)
    for r in p.select(month_key(F.col("created_at")).alias("m"), "size").collect():
        sizes[r.m].append(r.size)
    for r in sketch_jobs.approx_push_size_quantiles(spark, small_dir).collect():
        vals = sizes[r.month]
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


def test_sample_is_repeatable(spark, small_dir):
    a = sketch_jobs.sampled_push_counts_by_month(spark, small_dir, 0.1, 7).collect()
    b = sketch_jobs.sampled_push_counts_by_month(spark, small_dir, 0.1, 7).collect()
    assert sorted(a) == sorted(b)
    assert all(r.estimate == r.sampled / 0.1 for r in a)


def test_sample_estimates_a_large_month(spark):
    from eventlog.session import work_path

    root = work_path(spark, "test_sample")
    spark.range(200_000).select("id", F.lit("2016-03-05").cast("timestamp").alias("created_at")).write.parquet(f"{root}/pushes.parquet")
    whole = sketch_jobs.sampled_push_counts_by_month(spark, root, 0.1, 7).collect()
    assert len(whole) == 1 and abs(whole[0].estimate - 200_000) < 4_000
    # The files are cut into other tasks, as on a cluster with more cores.
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    tasks = spark.read.parquet(f"{root}/pushes.parquet").rdd.getNumPartitions()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert spark.read.parquet(f"{root}/pushes.parquet").rdd.getNumPartitions() > tasks
        assert sketch_jobs.sampled_push_counts_by_month(spark, root, 0.1, 7).collect() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_membership_has_no_false_negatives(spark, small_dir):
    logins = {r.actor_login for r in tables.pushes(spark, small_dir).select("actor_login").distinct().collect()}
    res = {r.login: r.maybe_present for r in sketch_jobs.actor_login_membership(spark, small_dir).collect()}
    assert all(res[x] for x in logins)
    absent = [k for k in res if k not in logins]
    assert absent and sum(res[k] for k in absent) <= 0.01 * len(absent)


def _components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for start in adj:
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            for y in adj[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        for x in seen:
            comp[x] = (min(seen), len(seen))
    return comp


def _depths(edges):
    edges = {(a, b) for a, b in edges if a != b}
    nodes = {x for e in edges for x in e}
    out = defaultdict(set)
    has_in = set()
    for a, b in edges:
        out[a].add(b)
        has_in.add(b)
    best = {}
    for root in sorted(nodes - has_in):
        dist = {root: 0}
        q = deque([root])
        while q:
            x = q.popleft()
            for y in out[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        for x, d in dist.items():
            if x not in best or d < best[x][1]:
                best[x] = (root, d)
    return {x: best.get(x, (None, None)) for x in nodes}


# An invented graph: a chain, a star, a cycle with no root, a self-edge and
# a diamond reached by two roots at the same distance.
EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("h", "s1"), ("h", "s2"), ("h", "s3"), ("x", "y"), ("y", "x"),
         ("z", "z"), ("r1", "m"), ("r2", "m"), ("m", "n")]


def test_graphs_on_hand_edges(spark):
    e = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(e).collect()}
    assert got == _components(EDGES)
    got = {r.node: (r.root, r.depth) for r in root_depths(e).collect()}
    assert got == _depths(EDGES)


def test_graphs_on_fork_events(spark, small_dir):
    edges = [(r.src, r.dst) for r in graph_jobs.fork_edges(spark, small_dir).collect()]
    got = {r.repo: (r.component, r.size) for r in graph_jobs.fork_network_components(spark, small_dir).collect()}
    assert got == _components(edges)
    got = {r.repo: (r.root, r.depth) for r in graph_jobs.fork_tree_depth(spark, small_dir).collect()}
    assert got == _depths(edges)


def test_copies_of_a_row_are_sampled_independently(spark, small_dir):
    folder = work_path(spark, "sample-test")
    pushes = tables.pushes(spark, small_dir)
    pushes.unionByName(pushes).write.parquet(f"{folder}/pushes.parquet")
    counts = [[tuple(r) for r in sketch_jobs.sampled_push_counts_by_month(spark, folder, 0.3).orderBy("month").collect()] for _ in range(2)]
    assert counts[0] == counts[1]
    assert {n % 2 for _, n, _ in counts[0]} == {0, 1}
    assert abs(sum(n for _, n, _ in counts[0]) / (2 * pushes.count()) - 0.3) < 0.03
