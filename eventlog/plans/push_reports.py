"""Reports over the loaded push table.

The push table is append-only and a file loaded twice repeats its rows, so
most reports count an event id once.  Copies of an id are equal in every
column, which makes ``count(DISTINCT id)`` per group exact; Spark plans it
as a partial aggregate on (group, id) followed by a count, so a hot group
is spread over many tasks by its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlog import tables
from eventlog.functions.hashes import bytes_to_hex, zero_hash
from eventlog.functions.names import owner_last_slash
from eventlog.functions.times import month_key
from eventlog.operators.sessions import longest_streaks, sessionize
from eventlog.operators.topk import frequent_keys, top_k, top_k_per_group

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def distinct_events(pushes: DataFrame) -> DataFrame:
    """One row per event id (copies are equal, so any copy will do)."""
    return pushes.dropDuplicates(["id"])


def monthly_push_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: distinct push events, commits pushed, distinct accounts."""
    ev = distinct_events(tables.pushes(spark, tables_dir).select("id", "created_at", "size", "actor_id"))
    return ev.groupBy(month_key(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("pushes"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("commits"),
        F.countDistinct("actor_id").alias("actors"),
    )


MONTHLY_PUSH_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (id) id, created_at, size, actor_id FROM pushes)
SELECT strftime(timezone('UTC', created_at), '%Y%m')::INT AS month, count(*)::BIGINT AS pushes,
       coalesce(sum(size), 0)::BIGINT AS commits, count(DISTINCT actor_id)::BIGINT AS actors
FROM ev GROUP BY 1
"""


def top_repos_per_month(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` repo names per month by distinct push events."""
    p = tables.pushes(spark, tables_dir)
    counts = p.groupBy(month_key(F.col("created_at")).alias("month"), "repo_name").agg(
        F.countDistinct("id").alias("cnt")
    )
    ranked = top_k_per_group(
        counts, ["month"], [F.col("cnt").desc(), F.col("repo_name").asc()], k, salt_on=F.xxhash64("repo_name")
    )
    return ranked.select("month", F.col("rank").cast("int"), "repo_name", "cnt")


TOP_REPOS_PER_MONTH_SQL = """
WITH c AS (
  SELECT strftime(timezone('UTC', created_at), '%Y%m')::INT AS month, repo_name, count(DISTINCT id)::BIGINT AS cnt
  FROM pushes GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY cnt DESC, repo_name) AS rank FROM c)
SELECT month, rank::INT AS rank, repo_name, cnt FROM r WHERE rank <= 5
"""


def daily_active_pushers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct accounts and distinct push events."""
    p = tables.pushes(spark, tables_dir)
    return p.groupBy(F.to_date("created_at").alias("day")).agg(
        F.countDistinct("actor_id").alias("actors"), F.countDistinct("id").alias("pushes")
    )


DAILY_ACTIVE_PUSHERS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT actor_id)::BIGINT AS actors,
       count(DISTINCT id)::BIGINT AS pushes
FROM pushes GROUP BY 1
"""


def pushes_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner (text before the last '/'): events, repos and accounts."""
    p = tables.pushes(spark, tables_dir)
    return p.groupBy(owner_last_slash(F.col("repo_name")).alias("owner")).agg(
        F.countDistinct("id").alias("pushes"),
        F.countDistinct("repo_name").alias("repos"),
        F.countDistinct("actor_id").alias("actors"),
    )


PUSHES_PER_OWNER_SQL = """
SELECT regexp_extract(repo_name, '(?s)^(.*)/', 1) AS owner, count(DISTINCT id)::BIGINT AS pushes,
       count(DISTINCT repo_name)::BIGINT AS repos, count(DISTINCT actor_id)::BIGINT AS actors
FROM pushes GROUP BY 1
"""


def hour_of_week_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct push events per (weekday 1=Monday..7=Sunday, UTC hour)."""
    p = tables.pushes(spark, tables_dir)
    return p.groupBy(
        (F.weekday("created_at") + 1).cast("int").alias("weekday"), F.hour("created_at").cast("int").alias("hour")
    ).agg(F.countDistinct("id").alias("pushes"))


HOUR_OF_WEEK_HEATMAP_SQL = """
SELECT isodow(timezone('UTC', created_at))::INT AS weekday, hour(timezone('UTC', created_at))::INT AS hour,
       count(DISTINCT id)::BIGINT AS pushes
FROM pushes GROUP BY 1, 2
"""


def repo_first_last_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repo id: first and last push, events, names used, latest name."""
    p = tables.pushes(spark, tables_dir)
    return p.groupBy("repo_id").agg(
        F.min("created_at").alias("first_push"),
        F.max("created_at").alias("last_push"),
        F.countDistinct("id").alias("pushes"),
        F.countDistinct("repo_name").alias("names"),
        F.max(F.struct("created_at", "repo_name"))["repo_name"].alias("latest_name"),
    )


REPO_FIRST_LAST_PUSH_SQL = """
SELECT repo_id, min(created_at) AS first_push, max(created_at) AS last_push, count(DISTINCT id)::BIGINT AS pushes,
       count(DISTINCT repo_name)::BIGINT AS names, max({'t': created_at, 'n': repo_name}).n AS latest_name
FROM pushes GROUP BY repo_id
"""


def actor_push_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each account's distinct push events, split at gaps longer
    than ``gap_minutes``."""
    # Copies of an event share its time, so they never move a session
    # boundary (a zero gap continues a session); counting distinct ids per
    # session replaces an up-front de-duplication shuffle.
    ev = tables.pushes(spark, tables_dir).select("id", "actor_id", "created_at", "repo_id")
    s = sessionize(ev, "actor_id", "created_at", gap_minutes * 60)
    return s.groupBy("actor_id", "session_start_us").agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.countDistinct("id").alias("pushes"),
        F.countDistinct("repo_id").alias("repos"),
    ).drop("session_start_us")


ACTOR_PUSH_SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT ON (id) id, actor_id, created_at, repo_id FROM pushes),
g AS (SELECT *, CASE WHEN lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at) IS NULL
                       OR created_at - lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s FROM ev),
n AS (SELECT *, sum(s) OVER (PARTITION BY actor_id ORDER BY created_at, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*)::BIGINT AS pushes,
       count(DISTINCT repo_id)::BIGINT AS repos
FROM n GROUP BY actor_id, sid
"""


def actor_active_day_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: active days, longest run of consecutive days, its start."""
    p = tables.pushes(spark, tables_dir)
    active = p.select("actor_id", F.to_date("created_at").alias("day"))
    return longest_streaks(active, "actor_id", "day")


ACTOR_ACTIVE_DAY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT actor_id, CAST(timezone('UTC', created_at) AS DATE) AS day FROM pushes),
g AS (SELECT actor_id, day, day - (row_number() OVER (PARTITION BY actor_id ORDER BY day))::INT AS grp FROM d),
r AS (SELECT actor_id, grp, count(*) AS len, min(day) AS start FROM g GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY actor_id ORDER BY len DESC, start) AS rk,
             sum(len) OVER (PARTITION BY actor_id) AS active_days FROM r)
SELECT actor_id, active_days::BIGINT AS active_days, len::INT AS longest_streak, start AS streak_start
FROM b WHERE rk = 1
"""


def push_size_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repo id over distinct events: pushes, commits, distinct commits,
    largest push and empty pushes."""
    ev = distinct_events(tables.pushes(spark, tables_dir).select("id", "repo_id", "size", "distinct_size"))
    return ev.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("commits"),
        F.coalesce(F.sum("distinct_size"), F.lit(0)).cast("bigint").alias("distinct_commits"),
        F.max("size").alias("max_size"),
        F.count(F.when(F.col("size") == 0, 1)).alias("empty_pushes"),
    )


PUSH_SIZE_BY_REPO_SQL = """
WITH ev AS (SELECT DISTINCT ON (id) id, repo_id, size, distinct_size FROM pushes)
SELECT repo_id, count(*)::BIGINT AS pushes, coalesce(sum(size), 0)::BIGINT AS commits,
       coalesce(sum(distinct_size), 0)::BIGINT AS distinct_commits, max(size) AS max_size,
       count(*) FILTER (WHERE size = 0)::BIGINT AS empty_pushes
FROM ev GROUP BY repo_id
"""


def repo_rename_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repo ids seen under several names, names in order of first use.

    The names of one repo are few, so gathering them per repo is bounded
    even for the hottest repository: its rows are first reduced to one row
    per (repo, name).
    """
    p = tables.pushes(spark, tables_dir)
    firsts = p.groupBy("repo_id", "repo_name").agg(F.min("created_at").alias("first_ts"))
    grouped = firsts.groupBy("repo_id").agg(
        F.sort_array(F.collect_list(F.struct("first_ts", "repo_name"))).alias("_n"),
        F.count(F.lit(1)).alias("_c"),
    ).where(F.col("_c") >= 2)
    names = F.transform(F.col("_n"), lambda x: x["repo_name"])
    lowered = F.transform(names, lambda n: F.translate(n, UPPER, LOWER))
    return grouped.select(
        "repo_id",
        names.alias("names"),
        F.col("_c").cast("int").alias("name_count"),
        (F.size(F.array_distinct(lowered)) == 1).alias("case_only"),
    )


REPO_RENAME_REPORT_SQL = """
WITH f AS (SELECT repo_id, repo_name, min(created_at) AS t FROM pushes GROUP BY repo_id, repo_name),
g AS (SELECT repo_id, list(repo_name ORDER BY t, repo_name) AS names, count(*) AS c FROM f
      GROUP BY repo_id HAVING count(*) >= 2)
SELECT repo_id, names, c::INT AS name_count,
       len(list_distinct(list_transform(names, lambda x: translate(x, '{UPPER}', '{LOWER}')))) = 1 AS case_only
FROM g
""".format(UPPER=UPPER, LOWER=LOWER)


def new_branch_pushes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: distinct events, those creating a branch (all-zero
    'before'), and their share."""
    p = tables.pushes(spark, tables_dir)
    new_branch = F.when(F.col("before") == zero_hash(), F.col("id"))
    agg = p.groupBy(month_key(F.col("created_at")).alias("month")).agg(
        F.countDistinct("id").alias("pushes"), F.countDistinct(new_branch).alias("new_branch_pushes")
    )
    return agg.withColumn("share", (F.col("new_branch_pushes") / F.col("pushes")).cast("double"))


NEW_BRANCH_PUSHES_BY_MONTH_SQL = """
SELECT strftime(timezone('UTC', created_at), '%Y%m')::INT AS month, count(DISTINCT id)::BIGINT AS pushes,
       count(DISTINCT id) FILTER (WHERE before = '\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00'::BLOB)::BIGINT AS new_branch_pushes,
       (count(DISTINCT id) FILTER (WHERE before = '\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x00'::BLOB))::DOUBLE
         / count(DISTINCT id) AS share
FROM pushes GROUP BY 1
"""


def dedupe_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct event id."""
    return distinct_events(tables.pushes(spark, tables_dir))


DEDUPE_PUSHES_SQL = "SELECT DISTINCT * FROM pushes"


def duplicate_push_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids loaded more than once: copies and the UTC day of the event."""
    p = tables.pushes(spark, tables_dir)
    return (
        p.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.to_date("created_at")).alias("day"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_PUSH_REPORT_SQL = """
SELECT id, count(*)::BIGINT AS copies, min(CAST(timezone('UTC', created_at) AS DATE)) AS day
FROM pushes GROUP BY id HAVING count(*) >= 2
"""


def busiest_pusher_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: the account with most distinct push events, its latest
    login that month, its events and their share of the month's events
    (ties to the smaller actor id).  Tracks how much one bot dominates."""
    p = tables.pushes(spark, tables_dir).withColumn("month", month_key(F.col("created_at")))
    per_actor = p.groupBy("month", "actor_id").agg(
        F.countDistinct("id").alias("pushes"),
        F.max(F.struct("created_at", "actor_login"))["actor_login"].alias("actor_login"),
    )
    totals = p.groupBy("month").agg(F.countDistinct("id").alias("_total"))
    top = top_k_per_group(
        per_actor, ["month"], [F.col("pushes").desc(), F.col("actor_id").asc()], 1, salt_on=F.xxhash64("actor_id")
    )
    return top.join(totals, "month").select(
        "month", "actor_id", "actor_login", "pushes", (F.col("pushes") / F.col("_total")).cast("double").alias("share")
    )


BUSIEST_PUSHER_BY_MONTH_SQL = """
WITH p AS (SELECT *, strftime(timezone('UTC', created_at), '%Y%m')::INT AS month FROM pushes),
a AS (SELECT month, actor_id, count(DISTINCT id)::BIGINT AS pushes,
             max({'t': created_at, 'l': actor_login}).l AS actor_login FROM p GROUP BY month, actor_id),
t AS (SELECT month, count(DISTINCT id) AS total FROM p GROUP BY month),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY pushes DESC, actor_id) AS rk FROM a)
SELECT r.month, actor_id, actor_login, pushes, pushes::DOUBLE / total AS share
FROM r JOIN t USING (month) WHERE rk = 1
"""


def repo_rename_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rename of a repository: when, from which name and to which, with the
    name it has now, for joining reports that know it under different names.

    Pushes are first reduced to the starts of runs under one name within a
    repository's day, so no repository's pushes are gathered in one task."""
    p = tables.pushes(spark, tables_dir).select("repo_id", "created_at", "id", "repo_name")
    order = ["created_at", "id"]
    daily = Window.partitionBy("repo_id", F.to_date("created_at")).orderBy(*order)
    starts = p.withColumn("before", F.lag("repo_name").over(daily)).where("before IS NULL OR before != repo_name")
    by_repo = Window.partitionBy("repo_id").orderBy(*order)
    whole = Window.partitionBy("repo_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    named = starts.withColumns({"old_name": F.lag("repo_name").over(by_repo), "current_name": F.last("repo_name").over(whole)})
    return named.where("old_name != repo_name").select(
        "repo_id", F.row_number().over(by_repo).alias("seq"), F.col("created_at").alias("renamed_at"),
        "old_name", F.col("repo_name").alias("new_name"), "current_name")


REPO_RENAME_TIMELINE_SQL = """
WITH events AS (SELECT DISTINCT repo_id, id, created_at, repo_name FROM pushes),
named AS (SELECT *, lag(repo_name) OVER w AS old_name,
                 last_value(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at, id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_name
          FROM events WINDOW w AS (PARTITION BY repo_id ORDER BY created_at, id))
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY created_at, id)::INT AS seq, created_at AS renamed_at,
       old_name, repo_name AS new_name, current_name
FROM named WHERE old_name <> repo_name
"""


def actor_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the accounts that first pushed in a month push in each later
    month.  An account is reduced to its months, of which the calendar has few."""
    p = tables.pushes(spark, tables_dir)
    number = F.year("created_at") * 12 + F.month("created_at") - 1
    months = p.groupBy("actor_id").agg(F.collect_set(number).alias("months")).select(
        F.array_min("months").alias("first"), F.explode("months").alias("month"))
    active = months.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", size).select(
        F.expr("CAST(first DIV 12 * 100 + first % 12 + 1 AS INT)").alias("cohort"), "months_after", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


ACTOR_RETENTION_BY_COHORT_SQL = """
WITH months AS (SELECT DISTINCT actor_id, date_trunc('month', timezone('UTC', created_at)) AS month FROM pushes),
cohorts AS (SELECT actor_id, min(month) AS cohort FROM months GROUP BY actor_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y%m')::INT AS cohort, date_diff('month', cohort, month)::INT AS months_after,
       any_value(cohort_size)::BIGINT AS cohort_size, count(*)::BIGINT AS active, count(*) / any_value(cohort_size) AS retention
FROM months JOIN cohorts USING (actor_id) JOIN sizes USING (cohort) GROUP BY cohort, month
"""


def frequent_before_hashes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent 'before' hashes, as ``top_before_hashes`` finds
    them, for tables whose hashes are too many to shuffle: most of them are
    ruled out by counts of hash buckets."""
    likely = frequent_keys(tables.pushes(spark, tables_dir).select("before"), "before", k)
    counts = likely.groupBy("before").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, [F.col("cnt").desc(), F.col("before")], k).select(bytes_to_hex(F.col("before")).alias("before"), "cnt")
