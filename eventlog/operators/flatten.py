"""Per-type flatteners: good events to the seven flat tables.

Input is the output of :func:`eventlog.sources.archives.parse_event_lines`
filtered to good events (it carries ``payload_v``, the payload as a
variant, and the raw ``line``).  Every flattener is a ``where`` on the exact
event type plus a projection, so all seven can share one scan of the
archives.  Text columns are sanitised so that they fit one CSV field; ids,
counts and times keep their types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlog.functions.text import join_labels, sanitize

PUSH = "push"
PUSH_COMMIT = "push_commit"
WATCH = "watch"
ISSUE_COMMENT = "issue_comment"
PULL_REQUEST = "pull_request"
ISSUES = "issues"
FORK = "fork"

# Event type that feeds each flat table, and the file-name suffix of each
# table's CSV files (DAY_SUFFIX.csv.gz).
TABLE_EVENT_TYPE = {
    PUSH: "PushEvent",
    PUSH_COMMIT: "PushEvent",
    WATCH: "WatchEvent",
    ISSUE_COMMENT: "IssueCommentEvent",
    PULL_REQUEST: "PullRequestEvent",
    ISSUES: "IssuesEvent",
    FORK: "ForkEvent",
}
TABLE_SUFFIX = {
    PUSH: "pushevent",
    PUSH_COMMIT: "push_commit",
    WATCH: "watchevent",
    ISSUE_COMMENT: "issuecommentevent",
    PULL_REQUEST: "pullrequestevent",
    ISSUES: "issuesevent",
    FORK: "forkevent",
}
FLAT_TABLES = [PUSH, PUSH_COMMIT, WATCH, ISSUE_COMMENT, PULL_REQUEST, ISSUES, FORK]

# Flat table each event type is routed to ('' means the type is dropped).
ROUTED_TYPES = {
    "PushEvent": PUSH,
    "WatchEvent": WATCH,
    "IssueCommentEvent": ISSUE_COMMENT,
    "PullRequestEvent": PULL_REQUEST,
    "IssuesEvent": ISSUES,
    "ForkEvent": FORK,
}

ENVELOPE = ["id", "actor_id", "actor_login", "repo_id", "repo_name", "created_at"]

# Column names and Spark types of each flat table, envelope first.
FLAT_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    PUSH: [("head", "string"), ("before", "string"), ("size", "bigint"), ("distinct_size", "bigint")],
    PUSH_COMMIT: [("author_name", "string"), ("author_email", "string"), ("sha", "string")],
    WATCH: [],
    ISSUE_COMMENT: [
        ("action", "string"), ("issue_id", "bigint"), ("issue_number", "bigint"), ("issue_url", "string"),
        ("issue_title", "string"), ("issue_state", "string"), ("issue_created_at", "string"),
        ("issue_user_login", "string"), ("issue_user_id", "bigint"), ("comment_id", "bigint"),
        ("comment_body", "string"),
    ],
    PULL_REQUEST: [
        ("number", "bigint"), ("action", "string"), ("url", "string"), ("title", "string"), ("state", "string"),
        ("body", "string"), ("merged", "int"), ("comments", "bigint"), ("commits", "bigint"),
        ("base_repo", "string"), ("head_repo", "string"), ("base_owner", "string"), ("head_owner", "string"),
        ("base_license", "string"), ("head_license", "string"), ("base_forks", "bigint"), ("head_forks", "bigint"),
    ],
    ISSUES: [
        ("action", "string"), ("issue_id", "bigint"), ("issue_number", "bigint"), ("issue_url", "string"),
        ("issue_title", "string"), ("issue_state", "string"), ("issue_created_at", "string"),
        ("issue_updated_at", "string"), ("issue_user_login", "string"), ("labels", "string"),
    ],
    FORK: [("forkee_name", "string"), ("forkee_owner_login", "string")],
}
ENVELOPE_TYPES = [("id", "bigint"), ("actor_id", "bigint"), ("actor_login", "string"), ("repo_id", "bigint"),
                  ("repo_name", "string"), ("created_at", "timestamp")]


def table_columns(table: str) -> list[tuple[str, str]]:
    return ENVELOPE_TYPES + FLAT_SCHEMAS[table]


def _p(path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(F.col("payload_v"), path, dtype)


def _envelope() -> list[Column]:
    return [
        F.col("id"), F.col("actor_id"), sanitize("actor_login").alias("actor_login"),
        F.col("repo_id"), sanitize("repo_name").alias("repo_name"), F.col("created_at"),
    ]


def _all_present(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


# Conditions a routed event's payload must meet to give its flat row.  An
# event of a routed type that fails its condition goes to the quarantine.
def payload_ok(table: str) -> Column:
    if table == PUSH:
        return _all_present(_p("$.head"), _p("$.before"), _p("$.size", "bigint"), _p("$.distinct_size", "bigint"))
    if table == PUSH_COMMIT:
        return _p("$.commits", "array<variant>").isNotNull()
    if table == WATCH:
        return F.lit(True)
    if table == ISSUE_COMMENT:
        # A text may be a JSON null, which gives ''; an absent one may not.
        texts = ["$.action", "$.issue.html_url", "$.issue.title", "$.issue.state", "$.issue.created_at",
                 "$.issue.user.login", "$.comment.body"]
        numbers = ["$.issue.id", "$.issue.number", "$.issue.user.id", "$.comment.id"]
        return _all_present(*[_p(p, "variant") for p in texts], *[_p(p, "bigint") for p in numbers])
    if table == PULL_REQUEST:
        return _all_present(_p("$.action"), _p("$.pull_request", "variant")) & ~F.is_variant_null(
            _p("$.pull_request", "variant")
        )
    if table == ISSUES:
        return _all_present(
            _p("$.action"), _p("$.issue.id", "bigint"), _p("$.issue.number", "bigint"), _p("$.issue.html_url"),
            _p("$.issue.title"), _p("$.issue.state"), _p("$.issue.created_at"), _p("$.issue.updated_at"),
            _p("$.issue.user.login"), _p("$.issue.labels", "array<variant>"),
        )
    if table == FORK:
        return _all_present(_p("$.forkee.name"), _p("$.forkee.owner.login"))
    raise ValueError(f"unknown flat table {table!r}")


def _owner_text(side: str) -> Column:
    # The owner object as JSON text in its original key order, unsanitised.
    # Taken from the raw line, since a variant stores keys sorted.
    text = F.get_json_object(F.col("line"), f"$.payload.pull_request.{side}.repo.owner")
    return F.coalesce(text, F.lit(""))


COMMIT_ELEMENT = "array<struct<sha:string,author:struct<name:string,email:string>>>"
LABELS = "array<struct<name:string>>"


def flat_columns(table: str, sanitize_text: bool = True) -> list[Column]:
    """The columns of one flat table as expressions over a good event row
    (for ``push_commit``, the envelope only; see :func:`commit_columns`)."""
    env = _envelope()
    if table == PUSH:
        return env + [
            sanitize(_p("$.head")).alias("head"),
            sanitize(_p("$.before")).alias("before"),
            _p("$.size", "bigint").alias("size"),
            _p("$.distinct_size", "bigint").alias("distinct_size"),
        ]
    if table in (PUSH_COMMIT, WATCH):
        return env
    if table == ISSUE_COMMENT:
        return env + [
            sanitize(_p("$.action")).alias("action"),
            _p("$.issue.id", "bigint").alias("issue_id"),
            _p("$.issue.number", "bigint").alias("issue_number"),
            sanitize(_p("$.issue.html_url")).alias("issue_url"),
            sanitize(_p("$.issue.title")).alias("issue_title"),
            sanitize(_p("$.issue.state")).alias("issue_state"),
            sanitize(_p("$.issue.created_at")).alias("issue_created_at"),
            sanitize(_p("$.issue.user.login")).alias("issue_user_login"),
            _p("$.issue.user.id", "bigint").alias("issue_user_id"),
            _p("$.comment.id", "bigint").alias("comment_id"),
            sanitize(_p("$.comment.body")).alias("comment_body"),
        ]
    if table == PULL_REQUEST:
        pr = "$.pull_request"
        cols = env + [
            _p(f"{pr}.number", "bigint").alias("number"),
            sanitize(_p("$.action")).alias("action"),
            sanitize(_p(f"{pr}.url")).alias("url"),
            sanitize(_p(f"{pr}.title")).alias("title"),
            sanitize(_p(f"{pr}.state")).alias("state"),
            sanitize(_p(f"{pr}.body")).alias("body"),
            F.when(F.coalesce(_p(f"{pr}.merged", "boolean"), F.lit(False)), 1).otherwise(0).cast("int").alias("merged"),
            _p(f"{pr}.comments", "bigint").alias("comments"),
            _p(f"{pr}.commits", "bigint").alias("commits"),
        ]
        cols += [sanitize(_p(f"{pr}.{side}.repo.full_name")).alias(f"{side}_repo") for side in ("base", "head")]
        cols += [_owner_text(side).alias(f"{side}_owner") for side in ("base", "head")]
        cols += [sanitize(_p(f"{pr}.{side}.repo.license.key")).alias(f"{side}_license") for side in ("base", "head")]
        cols += [
            F.coalesce(_p(f"{pr}.{side}.repo.forks", "bigint"), F.lit(0).cast("bigint")).alias(f"{side}_forks")
            for side in ("base", "head")
        ]
        return cols
    if table == ISSUES:
        clean = sanitize if sanitize_text else (lambda c: F.coalesce(c, F.lit("")))
        names = F.transform(_p("$.issue.labels", LABELS), lambda lab: lab["name"])
        return env + [
            clean(_p("$.action")).alias("action"),
            _p("$.issue.id", "bigint").alias("issue_id"),
            _p("$.issue.number", "bigint").alias("issue_number"),
            clean(_p("$.issue.html_url")).alias("issue_url"),
            clean(_p("$.issue.title")).alias("issue_title"),
            clean(_p("$.issue.state")).alias("issue_state"),
            clean(_p("$.issue.created_at")).alias("issue_created_at"),
            clean(_p("$.issue.updated_at")).alias("issue_updated_at"),
            clean(_p("$.issue.user.login")).alias("issue_user_login"),
            clean(join_labels(names)).alias("labels"),
        ]
    if table == FORK:
        return env + [
            sanitize(_p("$.forkee.name")).alias("forkee_name"),
            sanitize(_p("$.forkee.owner.login")).alias("forkee_owner_login"),
        ]
    raise ValueError(f"unknown flat table {table!r}")


def commit_columns(c: Column) -> list[Column]:
    """The per-commit columns of ``push_commit`` for one list element."""
    return [
        sanitize(c["author"]["name"]).alias("author_name"),
        sanitize(c["author"]["email"]).alias("author_email"),
        sanitize(c["sha"]).alias("sha"),
    ]


def commit_list() -> Column:
    return _p("$.commits", COMMIT_ELEMENT)


def routed(table: str) -> Column:
    """True for the events that give rows of ``table``."""
    return (F.col("type") == TABLE_EVENT_TYPE[table]) & payload_ok(table)


def _flattener(table: str):
    def run(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        return events.where(routed(table)).select(*flat_columns(table), *extra)

    return run


flatten_pushes = _flattener(PUSH)
flatten_pushes.__doc__ = "One row per push: envelope, both hashes as text, and the two counts."
flatten_watches = _flattener(WATCH)
flatten_watches.__doc__ = "One envelope row per star, whatever the payload holds."
flatten_issue_comments = _flattener(ISSUE_COMMENT)
flatten_issue_comments.__doc__ = "One row per comment; the user columns are the issue's author."
flatten_pull_requests = _flattener(PULL_REQUEST)
flatten_pull_requests.__doc__ = (
    "One row per pull request event.  A missing or null base or head repo, licence or fork count gives "
    "'' for text and 0 for forks."
)
flatten_forks = _flattener(FORK)
flatten_forks.__doc__ = "One row per fork: the fork's short name and its owner's login."


def unnest_push_commits(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed commit; an empty list gives none (``explode``,
    not ``explode_outer``), and the count follows the list, not ``size``."""
    pushes = events.where(routed(PUSH_COMMIT)).select(*flat_columns(PUSH_COMMIT), *extra,
                                                       F.explode(commit_list()).alias("c"))
    return pushes.select(*ENVELOPE, *extra, *commit_columns(F.col("c")))


def flatten_issues(events: DataFrame, extra: tuple[str, ...] = (), sanitize_text: bool = True) -> DataFrame:
    """One row per issue event, its labels collapsed into one string.

    With ``sanitize_text`` (the default, as for every flat table) the label
    separators are sanitised away too: ``bug``, ``a;b``, ``c,d`` give
    ``bug a. b c d``; without it, ``bug;a.,b;c,d``.
    """
    return events.where(routed(ISSUES)).select(*flat_columns(ISSUES, sanitize_text), *extra)


FLATTENERS = {
    PUSH: flatten_pushes,
    PUSH_COMMIT: unnest_push_commits,
    WATCH: flatten_watches,
    ISSUE_COMMENT: flatten_issue_comments,
    PULL_REQUEST: flatten_pull_requests,
    ISSUES: flatten_issues,
    FORK: flatten_forks,
}


def bad_payload() -> Column:
    """True for a good envelope of a routed type whose payload its flat
    table cannot read."""
    cond = F.lit(False)
    for event_type, table in ROUTED_TYPES.items():
        cond = cond | ((F.col("type") == event_type) & ~payload_ok(table))
    return cond


def bad_payload_lines(events: DataFrame) -> DataFrame:
    """Good envelopes whose payload cannot be flattened: archive, line and
    reason ``bad_payload``."""
    return events.where(bad_payload()).select("archive", "line", F.lit("bad_payload").alias("reason"))
