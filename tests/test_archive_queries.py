"""Archive-line jobs against plain SQL, and hand-written events."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventlog.operators import flatten
from eventlog.plans import archive_jobs as A
from eventlog.plans import event_reports as ER
from eventlog.session import work_path
from eventlog.sources.archives import SCAN_EVENT_ARCHIVES_SQL, parse_event_lines
from tests.conftest import sf_dir
from tests.oracle import assert_same

CASES = [
    (lambda s, d: A.scan_event_archives(s, d).drop("payload").select(
        "id", "type", "actor_id", "actor_login", "repo_id", "repo_name", "created_at", "archive"),
     SCAN_EVENT_ARCHIVES_SQL),
    (A.route_events_by_type, A.ROUTE_EVENTS_BY_TYPE_SQL),
    (A.late_event_report, A.LATE_EVENT_REPORT_SQL),
    (A.flatten_watches, A.FLATTEN_WATCHES_SQL),
    (A.flatten_pushes, A.FLATTEN_PUSHES_SQL),
    (A.flatten_forks, A.FLATTEN_FORKS_SQL),
    (A.unnest_push_commits, A.UNNEST_PUSH_COMMITS_SQL),
    (A.flatten_issue_comments, A.FLATTEN_ISSUE_COMMENTS_SQL),
    (A.flatten_pull_requests, A.FLATTEN_PULL_REQUESTS_SQL),
    (A.flatten_issues, A.FLATTEN_ISSUES_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", range(len(CASES)))
def test_matches_sql(spark, which, case):
    job, sql = CASES[case]
    d = sf_dir(which)
    assert_same(job(spark, d), d, sql)


# Invented events for the flatteners (ids, names and texts are made up).
HAND_EVENTS = [
    {"id": "101", "type": "PushEvent", "actor": {"id": 1, "login": "ann"}, "repo": {"id": 10, "name": "ann/tools"},
     "created_at": "2015-06-01T00:00:00Z",
     "payload": {"head": "a" * 40, "before": "0" * 40, "size": 3, "distinct_size": 1,
                 "commits": [{"sha": "b" * 40, "author": {"name": "O'Neil, A", "email": "a@example.org"}},
                             {"sha": "a" * 40, "author": {"name": "Бо", "email": "b@example.org"}}]}},
    {"id": "102", "type": "PushEvent", "actor": {"id": 2, "login": "bo"}, "repo": {"id": 11, "name": "ann/a/b"},
     "created_at": "2015-10-01T00:00:00Z",
     "payload": {"head": "c" * 40, "before": "a" * 40, "size": 70000, "distinct_size": 0, "commits": []}},
    {"id": "103", "type": "WatchEvent", "actor": {"id": 2, "login": "bo"}, "repo": {"id": 10, "name": "ann/tools"},
     "created_at": "2015-06-02T10:00:00Z", "payload": {"action": "started"}},
    {"id": "104", "type": "IssueCommentEvent", "actor": {"id": 2, "login": "bo"},
     "repo": {"id": 10, "name": "ann/tools"}, "created_at": "2015-06-03T11:00:00Z",
     "payload": {"action": "created",
                 "issue": {"id": 500, "number": 7, "html_url": "https://example.org/i/7", "title": "Crash",
                           "state": "open", "created_at": "2015-06-02T09:00:00Z", "user": {"login": "ann", "id": 1}},
                 "comment": {"id": 900, "body": "say \"hi\"\r\nbye"}}},
    {"id": "105", "type": "PullRequestEvent", "actor": {"id": 2, "login": "bo"},
     "repo": {"id": 10, "name": "ann/tools"}, "created_at": "2015-06-04T12:00:00Z",
     "payload": {"action": "closed", "pull_request": {
         "number": 8, "url": "https://example.org/p/8", "title": "Fix", "state": "closed", "body": None,
         "merged": True, "comments": 0, "commits": 1,
         "base": {"repo": {"full_name": "ann/tools", "owner": {"login": "ann", "id": 1},
                           "license": {"key": "mit"}, "forks": 4}},
         "head": {"repo": None}}}},
    {"id": "106", "type": "IssuesEvent", "actor": {"id": 1, "login": "ann"}, "repo": {"id": 10, "name": "ann/tools"},
     "created_at": "2015-06-05T13:00:00Z",
     "payload": {"action": "closed", "issue": {
         "id": 500, "number": 7, "html_url": "https://example.org/i/7", "title": "Crash", "state": "closed",
         "created_at": "2015-06-02T09:00:00Z", "updated_at": "2015-06-05T13:00:00Z", "user": {"login": "ann"},
         "labels": [{"name": "bug"}, {"name": "a;b"}, {"name": "c,d"}]}}},
    {"id": "107", "type": "ForkEvent", "actor": {"id": 2, "login": "bo"}, "repo": {"id": 10, "name": "ann/tools"},
     "created_at": "2015-06-06T14:00:00Z", "payload": {"forkee": {"name": "tools", "owner": {"login": "bo"}}}},
    {"id": "108", "type": "CreateEvent", "actor": {"id": 1, "login": "ann"}, "repo": {"id": 10, "name": "ann/tools"},
     "created_at": "2015-06-07T15:00:00Z", "payload": {"ref_type": "branch"}},
]

# Invented malformed lines, one per reason.
BAD_LINES = [
    ('{"id":"1","type":"PushEvent"', "not_json"),
    ("", "not_json"),
    ('[1,2]', "not_json"),
    ('{"id":"2","type":"PushEvent","Actor":{"id":1,"login":"x"},"repo":{"id":1,"name":"a/b"},'
     '"created_at":"2015-01-01T00:00:00Z","payload":{}}', "missing_field"),
    ('{"id":"3","type":"PushEvent","actor":{"id":"n/a","login":"x"},"repo":{"id":1,"name":"a/b"},'
     '"created_at":"2015-01-01T00:00:00Z","payload":{}}', "bad_type"),
    ('{"id":4,"type":"PushEvent","actor":{"id":1,"login":"x"},"repo":{"id":1,"name":"a/b"},'
     '"created_at":"2015-01-01T00:00:00Z","payload":{}}', "bad_type"),
    ('{"id":"5","type":"PushEvent","actor":{"id":1,"login":"x"},"repo":{"id":1,"name":"a/b"},'
     '"created_at":"2017/05/06 10:00","payload":{}}', "bad_time"),
    ('{"id":"6","type":"PushEvent","actor":{"id":1,"login":"x"},"repo":{"id":1,"name":"a/b"},'
     '"created_at":"2015-02-30T00:00:00Z","payload":{}}', "bad_time"),
]


@pytest.fixture(scope="module")
def hand(spark):
    rows = [("2015-06-01-0.json.gz", json.dumps(e, ensure_ascii=False)) for e in HAND_EVENTS]
    rows += [("2015-06-01-1.json.gz", line) for line, _ in BAD_LINES]
    lines = spark.createDataFrame(rows, "archive string, line string")
    return parse_event_lines(lines).where(F.col("reason").isNull()), parse_event_lines(lines)


def test_flatteners(hand):
    ev, _ = hand
    push = flatten.flatten_pushes(ev).collect()
    assert sorted(r.id for r in push) == [101, 102]
    commits = flatten.unnest_push_commits(ev).collect()
    assert sorted(r.author_name for r in commits) == ["O Neil  A", "Бо"]
    assert [r.id for r in flatten.flatten_watches(ev).collect()] == [103]
    ic = flatten.flatten_issue_comments(ev).first()
    assert ic.issue_user_login == "ann" and ic.comment_body == "say  hi   bye"
    pr = flatten.flatten_pull_requests(ev).first()
    assert (pr.merged, pr.base_license, pr.base_forks, pr.head_forks) == (1, "mit", 4, 0)
    assert (pr.body, pr.head_repo, pr.head_owner, pr.head_license) == ("", "", "", "")
    assert json.loads(pr.base_owner) == {"login": "ann", "id": 1}
    assert flatten.flatten_issues(ev).first().labels == "bug a. b c d"
    assert flatten.flatten_issues(ev, sanitize_text=False).first().labels == "bug;a.,b;c,d"
    fork = flatten.flatten_forks(ev).first()
    assert (fork.forkee_name, fork.forkee_owner_login) == ("tools", "bo")
    all_ids = set()
    for fn in flatten.FLATTENERS.values():
        all_ids |= {r.id for r in fn(ev).collect()}
    assert 108 not in all_ids


def test_offset_time_is_utc(spark):
    line = json.dumps({**HAND_EVENTS[0], "created_at": "2015-09-30T20:00:00-08:00"})
    df = parse_event_lines(spark.createDataFrame([("x", line)], "archive string, line string"))
    r = df.select(F.hour("created_at").alias("h"), F.date_format("created_at", "yyyyMM").alias("m")).first()
    assert (r.h, r.m) == (4, "201510")


def test_bad_line_reasons(hand):
    _, parsed = hand
    got = {r.line: r.reason for r in parsed.where(F.col("reason").isNotNull()).collect()}
    assert got == dict(BAD_LINES)


REPORT_CASES = [
    (ER.top_starred_repos, ER.TOP_STARRED_REPOS_SQL, True),
    (ER.top_forked_repos, ER.TOP_FORKED_REPOS_SQL, True),
    (ER.pr_merge_rate_by_repo, ER.PR_MERGE_RATE_BY_REPO_SQL, False),
    (ER.issue_comment_activity, ER.ISSUE_COMMENT_ACTIVITY_SQL, False),
    (ER.issue_label_counts, ER.ISSUE_LABEL_COUNTS_SQL, False),
    (ER.repo_activity_by_month, ER.REPO_ACTIVITY_BY_MONTH_SQL, False),
    (A.dedupe_event_lines, A.DEDUPE_EVENT_LINES_SQL, False),
    (ER.push_commit_coverage_by_month, ER.PUSH_COMMIT_COVERAGE_BY_MONTH_SQL, False),
    (ER.commits_per_author_email, ER.COMMITS_PER_AUTHOR_EMAIL_SQL, False),
    (ER.top_commit_authors, ER.TOP_COMMIT_AUTHORS_SQL, True),
    (ER.issue_time_to_close, ER.ISSUE_TIME_TO_CLOSE_SQL, False),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", range(len(REPORT_CASES)))
def test_reports_match_sql(spark, which, case):
    job, sql, ordered = REPORT_CASES[case]
    d = sf_dir(which)
    assert_same(job(spark, d), d, sql, ordered)


def test_fail_fast_policy(spark):
    import pyspark.errors

    d = sf_dir("odd")
    assert A.quarantine_malformed_lines(spark, d).count() > 0
    with pytest.raises(pyspark.errors.PySparkException) as err:
        A.quarantine_malformed_lines(spark, d, policy="fail").count()
    assert "bad archive line" in str(err.value)


def test_month_keys(spark):
    from eventlog.functions import month_end, month_key, month_label

    df = spark.createDataFrame([("2016-02-10T05:00:00Z",)], "t string").select(F.to_timestamp("t").alias("ts"))
    r = df.select(month_key(F.col("ts")).alias("k"), month_end(F.col("ts")).alias("e"),
                  month_label(F.col("ts")).alias("l")).first()
    assert (r.k, str(r.e), r.l) == (201602, "2016-02-29", "2016.02")


def test_read_archive_files_round_trip(spark, small_dir):
    import gzip
    import os
    import tempfile

    from eventlog import tables
    from eventlog.sources.archives import read_archive_files

    folder = tempfile.mkdtemp(dir="/tmp", prefix="archives-test-")
    lines = tables.event_lines(spark, small_dir).where(F.col("archive").startswith("2015-0"))
    by_archive = {}
    for r in lines.collect():
        by_archive.setdefault(r.archive, []).append(r.line)
    for name, rows in by_archive.items():
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as f:
            f.write("".join(x + "\n" for x in rows))
    back = read_archive_files(spark, os.path.join(folder, "*.json.gz"))
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def _stored_lines(spark, lines):
    root = work_path(spark, "test_lines")
    rows = [("2016-01-01-0.json.gz", x) for x in lines]
    spark.createDataFrame(rows, "archive string, line string").write.parquet(f"{root}/event_lines.parquet")
    return root


def _event(**payload):
    """A made-up comment event."""
    issue = {"id": 1, "number": 1, "html_url": "u", "title": "t", "state": "open", "created_at": "c", "user": {"login": "l", "id": 1}}
    return json.dumps({"id": "1", "type": "IssueCommentEvent", "actor": {"id": 1, "login": "a"}, "repo": {"id": 1, "name": "a/b"},
                       "created_at": "2016-01-01T00:00:00+00", "payload": {"action": "created", "issue": issue, **payload}})


def test_a_line_holds_exactly_one_object(spark):
    good = _event(comment={"id": 1, "body": "b"})
    bad = [good + " garbage}", good + " {}", good + "] x}", good + ",0] x}", "[" + good + "]", good + "," + good, "", " "]
    root = _stored_lines(spark, [good, "\t" + good + " ", *bad])
    assert A.scan_event_archives(spark, root).count() == 2
    assert [r.reason for r in A.quarantine_malformed_lines(spark, root).collect()] == ["not_json"] * len(bad)


def test_null_and_absent_texts_of_comments(spark):
    import pyspark.errors

    root = _stored_lines(spark, [_event(comment={"id": 1, "body": None}), _event(comment={"id": 2})])
    assert [(r.comment_id, r.comment_body) for r in A.flatten_issue_comments(spark, root).collect()] == [(1, "")]
    assert [r.reason for r in A.quarantine_malformed_lines(spark, root).collect()] == ["bad_payload"]
    with pytest.raises(pyspark.errors.PySparkException, match="bad_payload"):
        A.quarantine_malformed_lines(spark, root, policy="fail")
