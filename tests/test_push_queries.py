"""Push-table queries against plain SQL over the same table."""

from __future__ import annotations

import pytest

from eventlog.plans import push_reports as R
from eventlog.plans import workload as W
from tests.oracle import assert_same

CASES = [
    (W.push_count, W.PUSH_COUNT_SQL, False),
    (W.push_count_by_actor, W.PUSH_COUNT_BY_ACTOR_SQL, False),
    (W.push_count_by_owner, W.PUSH_COUNT_BY_OWNER_SQL, False),
    (W.push_hour_histogram, W.PUSH_HOUR_HISTOGRAM_SQL, True),
    (W.top_repos_by_pushes, W.TOP_REPOS_BY_PUSHES_SQL, True),
    (W.top_repos_in_time_range, W.TOP_REPOS_IN_TIME_RANGE_SQL, True),
    (W.top_before_hashes, W.TOP_BEFORE_HASHES_SQL, True),
    (R.monthly_push_counts, R.MONTHLY_PUSH_COUNTS_SQL, False),
    (R.top_repos_per_month, R.TOP_REPOS_PER_MONTH_SQL, False),
    (R.daily_active_pushers, R.DAILY_ACTIVE_PUSHERS_SQL, False),
    (R.pushes_per_owner, R.PUSHES_PER_OWNER_SQL, False),
    (R.hour_of_week_heatmap, R.HOUR_OF_WEEK_HEATMAP_SQL, False),
    (R.repo_first_last_push, R.REPO_FIRST_LAST_PUSH_SQL, False),
    (R.actor_push_sessions, R.ACTOR_PUSH_SESSIONS_SQL, False),
    (R.actor_active_day_streaks, R.ACTOR_ACTIVE_DAY_STREAKS_SQL, False),
    (R.push_size_by_repo, R.PUSH_SIZE_BY_REPO_SQL, False),
    (R.new_branch_pushes_by_month, R.NEW_BRANCH_PUSHES_BY_MONTH_SQL, False),
    (R.repo_rename_report, R.REPO_RENAME_REPORT_SQL, False),
    (R.busiest_pusher_by_month, R.BUSIEST_PUSHER_BY_MONTH_SQL, False),
    (R.repo_rename_timeline, R.REPO_RENAME_TIMELINE_SQL, False),
    (R.actor_retention_by_cohort, R.ACTOR_RETENTION_BY_COHORT_SQL, False),
    (R.frequent_before_hashes, W.TOP_BEFORE_HASHES_SQL, True),
    (R.dedupe_pushes, R.DEDUPE_PUSHES_SQL, False),
    (R.duplicate_push_report, R.DUPLICATE_PUSH_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql, ordered):
    assert_same(job(spark, small_dir), small_dir, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, job, sql, ordered):
    from tests.conftest import sf_dir

    odd = sf_dir("odd")
    assert_same(job(spark, odd), odd, sql, ordered)


def test_push_count_reads_only_footers(spark, small_dir):
    plan = W.push_count(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "Scan" in line]
    assert scans and all("count(*)" in line for line in scans)


def test_benchmark_workload_equals_the_seven_queries(spark, small_dir):
    got = {(r.query, r.position): (r.group_key, r.cnt) for r in W.push_benchmark_workload(spark, small_dir, 1).collect()}
    jobs = {"count": W.push_count, "filter": W.push_count_by_actor, "regexp": W.push_count_by_owner,
            "stat-small": W.push_hour_histogram, "stat": W.top_repos_by_pushes,
            "stat-time-limit": W.top_repos_in_time_range, "stat-large": W.top_before_hashes}
    want = {}
    for label, job in jobs.items():
        for pos, r in enumerate(job(spark, small_dir).collect(), start=1):
            key = "" if len(r) == 1 else str(r[0])
            want[(label, pos)] = (key, r[-1])
    assert got == want
