"""Jobs over the raw archive lines (``event_lines``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the work is
one narrow scan with per-type projections, plus at most one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog import tables
from eventlog.functions.times import archive_day, archive_hour
from eventlog.operators import flatten
from eventlog.sources.archives import (
    GOOD_EVENTS_SQL,
    SCAN_COLUMNS,
    bad_lines,
    fail_on_bad_lines,
    good_events,
    parse_event_lines,
    with_payload_text,
)

QUARANTINE_COLUMNS = ["archive", "line", "reason"]


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_event_lines(tables.event_lines(spark, tables_dir))


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good events with ``payload_v`` and ``line`` kept for the flatteners."""
    return good_events(parsed_lines(spark, tables_dir))


def scan_event_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event envelopes, one per good line, payload kept as JSON text."""
    return with_payload_text(events(spark, tables_dir)).select(*SCAN_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines plus routed events whose payload their table cannot read."""
    return bad_lines(parsed).unionByName(flatten.bad_payload_lines(good_events(parsed)))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, policy: str = "quarantine") -> DataFrame:
    """Every archive line that cannot be read as an event, with a reason.

    The quarantine is written as its own table in the job's folder and
    returned, read back.  With ``policy='fail'`` the job instead stops at the
    first bad line, so a day with a bad line is never half-converted.
    """
    from eventlog.session import work_path

    bad = quarantine(parsed_lines(spark, tables_dir))
    if policy == "fail":
        bad = fail_on_bad_lines(bad)
    elif policy != "quarantine":
        raise ValueError("policy must be 'quarantine' or 'fail'")
    out = f"{work_path(spark, 'quarantine_malformed_lines')}/quarantine"
    bad.write.parquet(out)
    return spark.read.parquet(out)


def _flat(table: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return flatten.FLATTENERS[table](events(spark, tables_dir))

    job.__name__ = f"flatten_{table}"
    job.__doc__ = f"The flat ``{table}`` table from the archive lines."
    return job


flatten_pushes = _flat(flatten.PUSH)
unnest_push_commits = _flat(flatten.PUSH_COMMIT)
flatten_watches = _flat(flatten.WATCH)
flatten_issue_comments = _flat(flatten.ISSUE_COMMENT)
flatten_pull_requests = _flat(flatten.PULL_REQUEST)
flatten_issues = _flat(flatten.ISSUES)
flatten_forks = _flat(flatten.FORK)


def route_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines per exact type, with the flat table each type feeds."""
    counts = events(spark, tables_dir).groupBy("type").agg(F.count(F.lit(1)).alias("events"))
    target = F.lit("")
    for event_type, table in flatten.ROUTED_TYPES.items():
        target = F.when(F.col("type") == event_type, F.lit(table)).otherwise(target)
    return counts.select("type", target.alias("target"), "events")


def dedupe_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id, taken from the copy in the earliest archive hour.

    ``min`` over a struct whose leading fields are the archive hour and the
    line text is an ordinary, map-side combinable aggregate, so no id's
    copies are ever gathered in one place; ties go to the smaller line.
    """
    ev = events(spark, tables_dir).select(
        "id",
        F.struct(
            archive_hour(F.col("archive")).alias("hour"),
            F.col("line"),
            F.col("archive"),
            F.col("type"),
            F.col("actor_id"),
            F.col("actor_login"),
            F.col("repo_id"),
            F.col("repo_name"),
            F.col("created_at"),
        ).alias("copy"),
    )
    best = ev.groupBy("id").agg(F.min("copy").alias("c"), F.count(F.lit(1)).alias("copies"))
    return best.select(
        "id", "c.type", "c.actor_id", "c.actor_login", "c.repo_id", "c.repo_name", "c.created_at", "c.archive",
        "copies",
    )


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive day: good lines, lines archived after their hour, max lag."""
    ev = events(spark, tables_dir).select(
        archive_day(F.col("archive")).alias("day"),
        archive_hour(F.col("archive")).alias("ahour"),
        F.date_trunc("hour", F.col("created_at")).alias("ehour"),
    )
    lag = F.floor((F.unix_seconds(F.col("ahour")) - F.unix_seconds(F.col("ehour"))) / 3600).cast("bigint")
    late = F.col("ehour") < F.col("ahour")
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(late, 1)).alias("late_events"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0).cast("bigint")).alias("max_lag_hours"),
    )


ROUTE_EVENTS_BY_TYPE_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT type,
       CASE type WHEN 'PushEvent' THEN 'push' WHEN 'WatchEvent' THEN 'watch'
                 WHEN 'IssueCommentEvent' THEN 'issue_comment' WHEN 'PullRequestEvent' THEN 'pull_request'
                 WHEN 'IssuesEvent' THEN 'issues' WHEN 'ForkEvent' THEN 'fork' ELSE '' END AS target,
       count(*)::BIGINT AS events
FROM good GROUP BY type
"""

LATE_EVENT_REPORT_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
h AS (
  SELECT CAST(regexp_extract(archive, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})-', 1) AS DATE) AS day,
         CAST(regexp_extract(archive, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})-', 1) AS TIMESTAMP)
           + to_hours(CAST(regexp_extract(archive, '-(\\d{{1,2}})\\.json\\.gz$', 1) AS INT)) AS ahour,
         date_trunc('hour', timezone('UTC', created_at)) AS ehour
  FROM good)
SELECT day, count(*)::BIGINT AS events, count(*) FILTER (WHERE ehour < ahour)::BIGINT AS late_events,
       coalesce(max(CASE WHEN ehour < ahour THEN (epoch(ahour) - epoch(ehour)) // 3600 END), 0)::BIGINT AS max_lag_hours
FROM h GROUP BY day
"""

FLATTEN_WATCHES_SQL = rf"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT id, actor_id, regexp_replace(actor_login, '[\\",;''\t\x00\r\n]', ' ', 'g') AS actor_login,
       repo_id, regexp_replace(repo_name, '[\\",;''\t\x00\r\n]', ' ', 'g') AS repo_name, created_at
FROM good WHERE type = 'WatchEvent'
"""


DEDUPE_EVENT_LINES_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
h AS (SELECT *, CAST(regexp_extract(archive, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})-', 1) AS TIMESTAMP)
             + to_hours(CAST(regexp_extract(archive, '-(\\d{{1,2}})\\.json\\.gz$', 1) AS INT)) AS ahour FROM good),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ahour, line) AS rk, count(*) OVER (PARTITION BY id) AS copies
      FROM h)
SELECT id, type, actor_id, actor_login, repo_id, repo_name, created_at, archive, copies::BIGINT AS copies
FROM r WHERE rk = 1
"""


def _clean_sql(expr: str) -> str:
    """SQL form of the text sanitising (nine characters to spaces)."""
    return "regexp_replace(coalesce(" + expr + ", ''), '[\\\\\",;''\\t\\x00\\r\\n]', ' ', 'g')"


def _present_sql(path: str) -> str:
    return f"coalesce(json_type(payload, '{path}'), 'NULL') <> 'NULL'"


FLATTEN_PUSHES_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT id, actor_id, {_clean_sql('actor_login')} AS actor_login, repo_id, {_clean_sql('repo_name')} AS repo_name,
       created_at, {_clean_sql("json_extract_string(payload, '$.head')")} AS head,
       {_clean_sql("json_extract_string(payload, '$.before')")} AS before,
       CAST(json_extract(payload, '$.size') AS BIGINT) AS size,
       CAST(json_extract(payload, '$.distinct_size') AS BIGINT) AS distinct_size
FROM good
WHERE type = 'PushEvent' AND {_present_sql('$.head')} AND {_present_sql('$.before')}
  AND {_present_sql('$.size')} AND {_present_sql('$.distinct_size')}
"""

FLATTEN_FORKS_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT id, actor_id, {_clean_sql('actor_login')} AS actor_login, repo_id, {_clean_sql('repo_name')} AS repo_name,
       created_at, {_clean_sql("json_extract_string(payload, '$.forkee.name')")} AS forkee_name,
       {_clean_sql("json_extract_string(payload, '$.forkee.owner.login')")} AS forkee_owner_login
FROM good
WHERE type = 'ForkEvent' AND {_present_sql('$.forkee.name')} AND {_present_sql('$.forkee.owner.login')}
"""

UNNEST_PUSH_COMMITS_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
c AS (SELECT *, unnest(json_extract(payload, '$.commits[*]')) AS c
      FROM good WHERE type = 'PushEvent' AND json_type(payload, '$.commits') = 'ARRAY')
SELECT id, actor_id, {_clean_sql('actor_login')} AS actor_login, repo_id, {_clean_sql('repo_name')} AS repo_name,
       created_at, {_clean_sql("json_extract_string(c, '$.author.name')")} AS author_name,
       {_clean_sql("json_extract_string(c, '$.author.email')")} AS author_email,
       {_clean_sql("json_extract_string(c, '$.sha')")} AS sha
FROM c
"""


def _text_sql(path: str, source: str = "payload") -> str:
    return _clean_sql(f"json_extract_string({source}, '{path}')")


def _int_sql(path: str) -> str:
    return f"CAST(json_extract(payload, '{path}') AS BIGINT)"


_ENVELOPE_SQL = (
    f"id, actor_id, {_clean_sql('actor_login')} AS actor_login, repo_id, {_clean_sql('repo_name')} AS repo_name, "
    "created_at"
)

# The rows of both issue tables with their lines, from ``good``.
COMMENT_ROWS_SQL = f"""
SELECT line, {_ENVELOPE_SQL}, {_text_sql('$.action')} AS action, {_int_sql('$.issue.id')} AS issue_id,
       {_int_sql('$.issue.number')} AS issue_number, {_text_sql('$.issue.html_url')} AS issue_url,
       {_text_sql('$.issue.title')} AS issue_title, {_text_sql('$.issue.state')} AS issue_state,
       {_text_sql('$.issue.created_at')} AS issue_created_at, {_text_sql('$.issue.user.login')} AS issue_user_login,
       {_int_sql('$.issue.user.id')} AS issue_user_id, {_int_sql('$.comment.id')} AS comment_id,
       {_text_sql('$.comment.body')} AS comment_body
FROM good
WHERE type = 'IssueCommentEvent'
  AND {' AND '.join(_present_sql(p) for p in ['$.issue.id', '$.issue.number', '$.issue.user.id', '$.comment.id'])}
  AND {' AND '.join(f"json_type(payload, '{p}') IS NOT NULL" for p in [
      '$.action', '$.issue.html_url', '$.issue.title', '$.issue.state', '$.issue.created_at', '$.issue.user.login',
      '$.comment.body'])}
"""

FLATTEN_ISSUE_COMMENTS_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT * EXCLUDE (line) FROM ({COMMENT_ROWS_SQL})
"""


def _owner_sql(side: str) -> str:
    path = f"$.pull_request.{side}.repo.owner"
    return (f"CASE WHEN {_present_sql(path)} THEN CAST(json_extract(payload, '{path}') AS VARCHAR) ELSE '' END")


FLATTEN_PULL_REQUESTS_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT {_ENVELOPE_SQL}, {_int_sql('$.pull_request.number')} AS number, {_text_sql('$.action')} AS action,
       {_text_sql('$.pull_request.url')} AS url, {_text_sql('$.pull_request.title')} AS title,
       {_text_sql('$.pull_request.state')} AS state, {_text_sql('$.pull_request.body')} AS body,
       CASE WHEN CAST(json_extract(payload, '$.pull_request.merged') AS BOOLEAN) THEN 1 ELSE 0 END AS merged,
       {_int_sql('$.pull_request.comments')} AS comments, {_int_sql('$.pull_request.commits')} AS commits,
       {_text_sql('$.pull_request.base.repo.full_name')} AS base_repo,
       {_text_sql('$.pull_request.head.repo.full_name')} AS head_repo,
       {_owner_sql('base')} AS base_owner, {_owner_sql('head')} AS head_owner,
       {_text_sql('$.pull_request.base.repo.license.key')} AS base_license,
       {_text_sql('$.pull_request.head.repo.license.key')} AS head_license,
       coalesce({_int_sql('$.pull_request.base.repo.forks')}, 0) AS base_forks,
       coalesce({_int_sql('$.pull_request.head.repo.forks')}, 0) AS head_forks
FROM good
WHERE type = 'PullRequestEvent' AND {_present_sql('$.action')} AND {_present_sql('$.pull_request')}
"""

ISSUE_ROWS_SQL = f"""
SELECT line, {_ENVELOPE_SQL}, {_text_sql('$.action')} AS action, {_int_sql('$.issue.id')} AS issue_id,
       {_int_sql('$.issue.number')} AS issue_number, {_text_sql('$.issue.html_url')} AS issue_url,
       {_text_sql('$.issue.title')} AS issue_title, {_text_sql('$.issue.state')} AS issue_state,
       {_text_sql('$.issue.created_at')} AS issue_created_at, {_text_sql('$.issue.updated_at')} AS issue_updated_at,
       {_text_sql('$.issue.user.login')} AS issue_user_login,
       {_clean_sql("array_to_string(list_transform(json_extract_string(payload, '$.issue.labels[*].name'), lambda l: replace(l, ';', '.,')), ';')")} AS labels
FROM good
WHERE type = 'IssuesEvent'
  AND {' AND '.join(_present_sql(p) for p in ['$.action', '$.issue.id', '$.issue.number', '$.issue.html_url',
                                               '$.issue.title', '$.issue.state', '$.issue.created_at',
                                               '$.issue.updated_at', '$.issue.user.login', '$.issue.labels'])}
"""

FLATTEN_ISSUES_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL})
SELECT * EXCLUDE (line) FROM ({ISSUE_ROWS_SQL})
"""
