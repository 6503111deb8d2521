"""Reports over the archive events: stars, forks, commits, pull requests
and issues.

Archives repeat some events (same text, later archive), so reports count
an event id once: ``count(DISTINCT id)``, or for per-commit rows a
de-duplication on (event id, position in the commit list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog.functions.times import archive_hour, month_key, parse_iso_datetime
from eventlog.operators import flatten
from eventlog.operators.topk import top_k
from eventlog.plans.archive_jobs import events
from eventlog.sources.archives import GOOD_EVENTS_SQL


def _payload(path: str, dtype: str = "string"):
    return F.try_variant_get(F.col("payload_v"), path, dtype)


def chosen_copies(ev: DataFrame, *extra) -> DataFrame:
    """One row per event id: the copy from the earliest archive hour, ties to
    the smaller line text.  ``extra`` columns are carried from that copy."""
    cols = [c if not isinstance(c, str) else F.col(c) for c in extra]
    copy = F.struct(archive_hour(F.col("archive")).alias("_hour"), F.col("line").alias("_line"), *cols)
    best = ev.groupBy("id").agg(F.min(copy).alias("_c"))
    return best.select("id", "_c.*").drop("_hour", "_line")


def repo_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repo id and month: pushes, stars, forks, opened PRs and issues."""
    ev = chosen_copies(
        events(spark, tables_dir),
        "type",
        "repo_id",
        "created_at",
        _payload("$.action").alias("action"),
    )

    def n(cond):
        return F.count(F.when(cond, 1))

    t, a = F.col("type"), F.col("action")
    agg = ev.groupBy("repo_id", month_key(F.col("created_at")).alias("month")).agg(
        n(t == "PushEvent").alias("pushes"),
        n(t == "WatchEvent").alias("stars"),
        n(t == "ForkEvent").alias("forks"),
        n((t == "PullRequestEvent") & (a == "opened")).alias("prs_opened"),
        n((t == "IssuesEvent") & (a == "opened")).alias("issues_opened"),
    )
    counts = ["pushes", "stars", "forks", "prs_opened", "issues_opened"]
    return agg.where(sum((F.col(c) for c in counts), F.lit(0)) > 0)


def _latest_name():
    return F.max(F.struct("created_at", "repo_name"))["repo_name"]


def top_starred_repos(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten repos starred by the most distinct accounts."""
    ev = events(spark, tables_dir).where(F.col("type") == "WatchEvent")
    agg = ev.groupBy("repo_id").agg(_latest_name().alias("repo_name"), F.countDistinct("actor_id").alias("stars"))
    return top_k(agg, [F.col("stars").desc(), F.col("repo_id").asc()], k)


def top_forked_repos(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten repos forked most often (distinct fork events)."""
    ev = events(spark, tables_dir).where(F.col("type") == "ForkEvent")
    agg = ev.groupBy("repo_id").agg(_latest_name().alias("repo_name"), F.countDistinct("id").alias("forks"))
    return top_k(agg, [F.col("forks").desc(), F.col("repo_id").asc()], k)


def _normalised_email(c):
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def distinct_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit rows of push events, once per (event id, list position)."""
    pushes = events(spark, tables_dir).where(
        (F.col("type") == "PushEvent") & flatten.payload_ok(flatten.PUSH_COMMIT)
    )
    rows = pushes.select(
        "id", "repo_id", "created_at", F.posexplode(_payload("$.commits", flatten.COMMIT_ELEMENT)).alias("pos", "c")
    )
    return rows.dropDuplicates(["id", "pos"]).select(
        "id",
        "repo_id",
        "created_at",
        flatten.sanitize(F.col("c.author.email")).alias("author_email"),
        flatten.sanitize(F.col("c.sha")).alias("sha"),
    )


def commits_per_author_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised author email: commits, distinct shas, repos, first and
    last push time."""
    c = distinct_commits(spark, tables_dir).withColumn("author_email", _normalised_email(F.col("author_email")))
    return c.groupBy("author_email").agg(
        F.count(F.lit(1)).alias("commits"),
        F.countDistinct("sha").alias("distinct_shas"),
        F.countDistinct("repo_id").alias("repos"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def top_commit_authors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten author emails with most pushed commits."""
    c = distinct_commits(spark, tables_dir).withColumn("author_email", _normalised_email(F.col("author_email")))
    agg = c.groupBy("author_email").agg(F.count(F.lit(1)).alias("commits"))
    return top_k(agg, [F.col("commits").desc(), F.col("author_email").asc()], k)


def pr_merge_rate_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repo id: closed pull request events, merged ones, merge rate."""
    ev = events(spark, tables_dir).where(F.col("type") == "PullRequestEvent")
    closed = _payload("$.action") == "closed"
    merged = closed & F.coalesce(_payload("$.pull_request.merged", "boolean"), F.lit(False))
    agg = ev.where(closed).groupBy("repo_id").agg(
        F.countDistinct("id").alias("closed"), F.countDistinct(F.when(merged, F.col("id"))).alias("merged")
    )
    return agg.withColumn("merge_rate", (F.col("merged") / F.col("closed")).cast("double"))


def issue_time_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue (repo id, number) with a close event: opened and latest close
    time, and hours open."""
    ev = events(spark, tables_dir).where(
        (F.col("type") == "IssuesEvent") & (_payload("$.action") == "closed") & _payload("$.issue.number", "bigint").isNotNull()
    )
    latest = ev.groupBy("repo_id", _payload("$.issue.number", "bigint").alias("issue_number")).agg(
        F.max(F.struct(F.col("created_at"), F.col("id"), _payload("$.issue.created_at").alias("opened"))).alias("_l")
    )
    opened = parse_iso_datetime(F.col("_l.opened"))
    closed = F.col("_l.created_at")
    return latest.select(
        "repo_id",
        "issue_number",
        opened.alias("opened_at"),
        closed.alias("closed_at"),
        ((F.unix_micros(closed) - F.unix_micros(opened)) / F.lit(3_600_000_000)).cast("double").alias("hours_open"),
    )


def issue_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw label name: distinct issue events carrying it."""
    ev = events(spark, tables_dir).where(F.col("type") == "IssuesEvent")
    names = ev.select("id", F.explode(_payload("$.issue.labels", flatten.LABELS)).alias("l")).select(
        "id", F.col("l.name").alias("label")
    )
    return names.where(F.col("label").isNotNull()).groupBy("label").agg(F.countDistinct("id").alias("events"))


def issue_comment_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue (repo id, number): comment events, distinct commenters, and
    first and last comment time."""
    ev = events(spark, tables_dir).where(F.col("type") == "IssueCommentEvent")
    number = _payload("$.issue.number", "bigint")
    return (
        ev.where(number.isNotNull())
        .groupBy("repo_id", number.alias("issue_number"))
        .agg(
            F.countDistinct("id").alias("comments"),
            F.countDistinct("actor_id").alias("commenters"),
            F.min("created_at").alias("first_comment"),
            F.max("created_at").alias("last_comment"),
        )
    )


TOP_STARRED_REPOS_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT repo_id, max({{'t': created_at, 'n': repo_name}}).n AS repo_name, count(DISTINCT actor_id)::BIGINT AS stars
FROM good WHERE type = 'WatchEvent' GROUP BY repo_id ORDER BY stars DESC, repo_id LIMIT 10
"""

TOP_FORKED_REPOS_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT repo_id, max({{'t': created_at, 'n': repo_name}}).n AS repo_name, count(DISTINCT id)::BIGINT AS forks
FROM good WHERE type = 'ForkEvent' GROUP BY repo_id ORDER BY forks DESC, repo_id LIMIT 10
"""

PR_MERGE_RATE_BY_REPO_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
c AS (SELECT DISTINCT id, repo_id, coalesce(CAST(json_extract(payload, '$.pull_request.merged') AS BOOLEAN), false) AS m
      FROM good WHERE type = 'PullRequestEvent' AND json_extract_string(payload, '$.action') = 'closed')
SELECT repo_id, count(DISTINCT id)::BIGINT AS closed, count(DISTINCT id) FILTER (WHERE m)::BIGINT AS merged,
       (count(DISTINCT id) FILTER (WHERE m))::DOUBLE / count(DISTINCT id) AS merge_rate
FROM c GROUP BY repo_id
"""

ISSUE_COMMENT_ACTIVITY_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
c AS (SELECT id, repo_id, actor_id, created_at, CAST(json_extract(payload, '$.issue.number') AS BIGINT) AS n
      FROM good WHERE type = 'IssueCommentEvent')
SELECT repo_id, n AS issue_number, count(DISTINCT id)::BIGINT AS comments, count(DISTINCT actor_id)::BIGINT AS commenters,
       min(created_at) AS first_comment, max(created_at) AS last_comment
FROM c WHERE n IS NOT NULL GROUP BY repo_id, n
"""

ISSUE_LABEL_COUNTS_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
l AS (SELECT id, unnest(json_extract_string(payload, '$.issue.labels[*].name')) AS label
      FROM good WHERE type = 'IssuesEvent')
SELECT label, count(DISTINCT id)::BIGINT AS events FROM l WHERE label IS NOT NULL GROUP BY label
"""

REPO_ACTIVITY_BY_MONTH_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
h AS (SELECT *, CAST(regexp_extract(archive, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})-', 1) AS TIMESTAMP)
             + to_hours(CAST(regexp_extract(archive, '-(\\d{{1,2}})\\.json\\.gz$', 1) AS INT)) AS ahour FROM good),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ahour, line) AS rk FROM h),
e AS (SELECT repo_id, strftime(timezone('UTC', created_at), '%Y%m')::INT AS month, type,
             json_extract_string(payload, '$.action') AS action FROM r WHERE rk = 1),
a AS (SELECT repo_id, month,
             count(*) FILTER (WHERE type = 'PushEvent')::BIGINT AS pushes,
             count(*) FILTER (WHERE type = 'WatchEvent')::BIGINT AS stars,
             count(*) FILTER (WHERE type = 'ForkEvent')::BIGINT AS forks,
             count(*) FILTER (WHERE type = 'PullRequestEvent' AND action = 'opened')::BIGINT AS prs_opened,
             count(*) FILTER (WHERE type = 'IssuesEvent' AND action = 'opened')::BIGINT AS issues_opened
      FROM e GROUP BY repo_id, month)
SELECT * FROM a WHERE pushes + stars + forks + prs_opened + issues_opened > 0
"""


def push_commit_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of push events (one per distinct id): pushes, commits they
    declare (``size``), commits their archives list, and pushes whose list
    is shorter than their size (archives cap the list, so per-commit reports
    undercount those pushes)."""
    ev = events(spark, tables_dir).where(
        (F.col("type") == "PushEvent") & flatten.payload_ok(flatten.PUSH)
    )
    per_push = ev.select(
        "id",
        month_key(F.col("created_at")).alias("month"),
        _payload("$.size", "bigint").alias("size"),
        F.coalesce(F.size(_payload("$.commits", "array<variant>")), F.lit(0)).cast("bigint").alias("listed"),
    ).dropDuplicates(["id"])
    return per_push.groupBy("month").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.sum("size").cast("bigint").alias("declared_commits"),
        F.sum("listed").cast("bigint").alias("listed_commits"),
        F.count(F.when(F.col("size") > F.col("listed"), 1)).alias("truncated_pushes"),
    )


PUSH_COMMIT_COVERAGE_BY_MONTH_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
p AS (SELECT DISTINCT ON (id) id, strftime(timezone('UTC', created_at), '%Y%m')::INT AS month,
             CAST(json_extract(payload, '$.size') AS BIGINT) AS size,
             coalesce(json_array_length(json_extract(payload, '$.commits')), 0)::BIGINT AS listed
      FROM good
      WHERE type = 'PushEvent' AND json_extract(payload, '$.head') IS NOT NULL
        AND json_type(payload, '$.head') <> 'NULL' AND json_type(payload, '$.before') <> 'NULL'
        AND json_type(payload, '$.size') <> 'NULL' AND json_type(payload, '$.distinct_size') <> 'NULL'
        AND json_extract(payload, '$.before') IS NOT NULL AND json_extract(payload, '$.size') IS NOT NULL
        AND json_extract(payload, '$.distinct_size') IS NOT NULL)
SELECT month, count(*)::BIGINT AS pushes, sum(size)::BIGINT AS declared_commits, sum(listed)::BIGINT AS listed_commits,
       count(*) FILTER (WHERE size > listed)::BIGINT AS truncated_pushes
FROM p GROUP BY month
"""


_COMMITS_SQL = """
c AS (SELECT id, actor_id, actor_login, repo_id, repo_name, created_at, json_extract(payload, '$.commits[*]') AS l
      FROM good WHERE type = 'PushEvent' AND json_type(payload, '$.commits') = 'ARRAY'),
e AS (SELECT *, unnest(l) AS c, generate_subscripts(l, 1) AS pos FROM c),
d AS (SELECT DISTINCT ON (id, pos) id, repo_id, created_at,
             lower(regexp_replace(regexp_replace(coalesce(json_extract_string(c, '$.author.email'), ''),
                                                 '[\\\\",;''\\t\\x00\\r\\n]', ' ', 'g'),
                                  '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS author_email,
             regexp_replace(coalesce(json_extract_string(c, '$.sha'), ''), '[\\\\",;''\\t\\x00\\r\\n]', ' ', 'g') AS sha
      FROM e)
"""

COMMITS_PER_AUTHOR_EMAIL_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}), {_COMMITS_SQL}
SELECT author_email, count(*)::BIGINT AS commits, count(DISTINCT sha)::BIGINT AS distinct_shas,
       count(DISTINCT repo_id)::BIGINT AS repos, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM d GROUP BY author_email
"""

TOP_COMMIT_AUTHORS_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}), {_COMMITS_SQL}
SELECT author_email, count(*)::BIGINT AS commits FROM d GROUP BY author_email ORDER BY commits DESC, author_email LIMIT 10
"""

ISSUE_TIME_TO_CLOSE_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
e AS (SELECT DISTINCT ON (id) id, repo_id, created_at, CAST(json_extract(payload, '$.issue.number') AS BIGINT) AS n,
             json_extract_string(payload, '$.issue.created_at') AS o
      FROM good WHERE type = 'IssuesEvent' AND json_extract_string(payload, '$.action') = 'closed'),
l AS (SELECT *, row_number() OVER (PARTITION BY repo_id, n ORDER BY created_at DESC, id DESC) AS rk,
             CASE WHEN regexp_full_match(o, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
                  THEN try_cast(o AS TIMESTAMPTZ) END AS opened
      FROM e WHERE n IS NOT NULL)
SELECT repo_id, n AS issue_number, opened AS opened_at, created_at AS closed_at,
       (epoch_us(created_at) - epoch_us(opened)) / 3600000000.0 AS hours_open
FROM l WHERE rk = 1
"""
