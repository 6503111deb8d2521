"""Related repositories, influence, issue backlogs and comment search."""

from __future__ import annotations

import json
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from eventlog.operators.influence import influence_scores
from eventlog.operators.overlap import most_similar_sets
from eventlog.operators.text_search import search, write_index
from eventlog.plans import comment_search, issue_reports, star_reports
from eventlog.session import work_path
from tests.conftest import sf_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (star_reports.related_repos_by_stars, star_reports.RELATED_REPOS_BY_STARS_SQL),
    (issue_reports.open_issue_backlog_by_month, issue_reports.OPEN_ISSUE_BACKLOG_BY_MONTH_SQL),
    (comment_search.search_issue_comments, comment_search.SEARCH_ISSUE_COMMENTS_SQL),
])
def test_jobs_equal_plain_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), sf_dir(folder), sql)


@pytest.mark.parametrize("many", [1, 4, 20, 1000])
def test_similar_sets_equal_all_pairs(spark, many):
    """Some members are in most sets, most in few, and some sets are equal."""
    rng = random.Random(5)
    sets = {i: {m for m in range(6) if rng.random() < 0.5} | {rng.randrange(6, 90) for _ in range(rng.randrange(4))}
            for i in range(70)}
    rows = [(i, m) for i, s in sets.items() for m in s]
    got = most_similar_sets(spark.createDataFrame(rows + rows[:50], "item bigint, member bigint"), 5, many).collect()
    want = set()
    for i, s in sets.items():
        others = [(-len(s & t) / len(s | t), -len(s & t), j) for j, t in sets.items() if j != i and s & t]
        want |= {(i, rank, j, -shared, -similarity) for rank, (similarity, shared, j) in enumerate(sorted(others)[:5], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_influence_solves_its_equation(spark):
    """Cycles, accounts that link to nobody, repeated links and links to oneself."""
    rng = random.Random(3)
    links = [(f"u{rng.randrange(40)}", f"u{int(rng.paretovariate(0.7)) % 60}") for _ in range(150)]
    links += [("a", "b"), ("b", "a"), ("a", "b"), ("c", "c")]
    got = {r.node: r for r in influence_scores(spark.createDataFrame(links, "src string, dst string")).collect()}
    links = {(s, d) for s, d in links if s != d}
    names = sorted({x for link in links for x in link})
    place = {x: i for i, x in enumerate(names)}
    n = len(names)
    passed = np.zeros((n, n))
    for s, d in links:
        passed[place[d], place[s]] = 1
    followers = passed.sum(axis=1)
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    assert set(got) == set(names)
    for x, i in place.items():
        assert abs(got[x].score - exact[i]) <= 1e-3 * exact[i]
        assert got[x].followers == followers[i]
    assert math.isclose(sum(r.score for r in got.values()), 1)


def test_no_links_give_no_scores(spark):
    assert influence_scores(spark.createDataFrame([("a", "a")], "src string, dst string")).count() == 0


def _issue_line(event: int, number: int, state: str, at: str) -> str:
    """A made-up issue event of repository 7."""
    issue = {"id": number, "number": number, "html_url": "u", "title": "t", "state": state, "created_at": at,
             "updated_at": at, "user": {"login": "x", "id": 1}, "labels": []}
    return json.dumps({"id": str(event), "type": "IssuesEvent", "actor": {"id": 1, "login": "x"},
                       "repo": {"id": 7, "name": "x/y"}, "created_at": at, "public": True,
                       "payload": {"action": "opened", "issue": issue}})


def test_backlog_over_quiet_months_and_ends(spark):
    lines = [
        _issue_line(1, 1, "open", "2014-11-05T00:00:00Z"),    # open before the first month
        _issue_line(2, 1, "closed", "2015-03-01T00:00:00Z"),  # the first instant of March
        _issue_line(3, 2, "open", "2015-03-31T23:59:59Z"),
        _issue_line(4, 3, "open", "2015-03-05T00:00:00Z"),    # opened and closed in one month
        _issue_line(5, 3, "closed", "2015-03-06T00:00:00Z"),
        _issue_line(6, 2, "closed", "2019-01-01T00:00:00Z"),  # after the last month
    ]
    folder = work_path(spark, "test_backlog")
    spark.createDataFrame([("2015-01-01-0.json.gz", x) for x in lines + lines[:3]], "archive string, line string").write.parquet(
        f"{folder}/event_lines.parquet")
    rows = {r.month: (r.opened, r.closed, r.open_issues)
            for r in issue_reports.open_issue_backlog_by_month(spark, folder).collect()}
    assert len(rows) == 48
    assert rows[201501] == rows[201502] == (0, 0, 1)
    assert rows[201503] == (1, 1, 1)
    assert rows[201504] == rows[201812] == (0, 0, 1)


def test_search_ranks_as_a_plain_calculation(spark):
    """Made-up texts in several scripts, some empty, one null."""
    rng = random.Random(9)
    vocabulary = ["Crash", "crash", "slow", "Größe", "größe", "データ", "x1", "на", "…", "don-t"]
    texts = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(12))), f"label {i}") for i in range(80)]
    texts.append((80, None, None))
    path = f"{work_path(spark, 'test_search')}/index"
    write_index(spark.createDataFrame(texts, "text_id bigint, text string, label string"), path)
    phrases = ["crash crash SLOW", "größe, データ", "absent", "", "crash crash SLOW"]
    got = defaultdict(list)
    for r in search(spark, path, phrases, 7).orderBy("phrase", "rank").collect():
        assert r.label == f"label {r.text_id}"
        got[r.phrase].append((r.text_id, r.score))

    split = {i: [w.lower() for w in re.findall(r"[^\W_]+", t or "")] for i, t, _ in texts}
    mean = sum(map(len, split.values())) / len(split)
    for phrase in set(phrases):
        scores = {}
        for word in {w.lower() for w in re.findall(r"[^\W_]+", phrase)}:
            n = sum(word in ws for ws in split.values())
            for i, ws in split.items():
                if word in ws:
                    f = ws.count(word)
                    part = math.log(1 + (len(split) - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * len(ws) / mean))
                    scores[i] = scores.get(i, 0) + part
        want = sorted(((i, round(s, 4)) for i, s in scores.items()), key=lambda x: (-x[1], x[0]))[:7]
        assert got[phrase] == want


def test_search_in_an_empty_index(spark):
    path = f"{work_path(spark, 'test_search')}/index"
    write_index(spark.createDataFrame([], "text_id bigint, text string, label string"), path)
    assert search(spark, path, ["crash"]).count() == 0


@pytest.mark.parametrize("job", [
    star_reports.related_repos_by_stars, star_reports.account_influence_scores, issue_reports.open_issue_backlog_by_month,
    comment_search.search_issue_comments])
def test_no_good_events_give_no_rows(spark, job):
    for lines in [], [("2015-01-01-0.json.gz", "not an event"), ("2015-01-01-0.json.gz", None)]:
        folder = work_path(spark, "test_no_events")
        spark.createDataFrame(lines, "archive string, line string").write.parquet(f"{folder}/event_lines.parquet")
        assert job(spark, folder).count() == 0
