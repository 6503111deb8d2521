"""Reports that rebuild the state of issues from their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlog.operators import flatten
from eventlog.plans.archive_jobs import ISSUE_ROWS_SQL, events
from eventlog.sources.archives import GOOD_EVENTS_SQL

FIRST_MONTH = 201501
LAST_MONTH = 201812


def _month_number(key: int) -> int:
    return key // 100 * 12 + key % 100 - 1


def open_issue_backlog_by_month(spark: SparkSession, tables_dir: str, first_month: int = FIRST_MONTH,
                                last_month: int = LAST_MONTH) -> DataFrame:
    """Per repository and month: issues ``opened`` and ``closed`` over the month
    and ``open_issues`` at its end, quiet months included.

    An issue is as its latest event left it; one that opens and closes within a
    month counts in neither column.  Events before ``first_month`` only set what is
    open when it begins.  Each issue is first reduced to its last state in each
    month, so later steps see no more rows than months for each issue.
    """
    first, last = _month_number(first_month), _month_number(last_month)
    rows = flatten.flatten_issues(events(spark, tables_dir), ("line",))
    number = F.greatest(F.year("created_at") * 12 + F.month("created_at") - 1, F.lit(first - 1))
    latest = F.max(F.struct("created_at", "id", "line", "issue_state"))["issue_state"]
    states = rows.withColumn("at", number).where(F.col("at") <= last).groupBy("repo_id", "issue_number", "at").agg(
        (latest == "open").alias("is_open"))
    was_open = F.lag("is_open", 1, False).over(Window.partitionBy("repo_id", "issue_number").orderBy("at"))
    changes = states.withColumn("was_open", was_open).groupBy("repo_id", "at").agg(
        F.count(F.when(F.col("is_open") & ~F.col("was_open"), 1)).alias("opened"),
        F.count(F.when(~F.col("is_open") & F.col("was_open"), 1)).alias("closed"))
    quiet = changes.groupBy("repo_id").agg(F.min("at").alias("since")).select(
        "repo_id", F.explode(F.sequence("since", F.lit(last))).alias("at"),
        F.lit(0).cast("bigint").alias("opened"), F.lit(0).cast("bigint").alias("closed"))
    months = changes.unionByName(quiet).groupBy("repo_id", "at").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("repo_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    backlog = months.withColumn("open_issues", F.sum(F.col("opened") - F.col("closed")).over(so_far))
    month = (F.expr("at DIV 12") * 100 + F.col("at") % 12 + 1).cast("int").alias("month")
    return backlog.where(F.col("at") >= first).select("repo_id", month, "opened", "closed", "open_issues")


OPEN_ISSUE_BACKLOG_BY_MONTH_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
issue_rows AS ({ISSUE_ROWS_SQL}),
ends AS (SELECT timezone('UTC', m) AS month_start, timezone('UTC', m + INTERVAL 1 MONTH) AS month_end,
                strftime(m, '%Y%m')::INT AS month
         FROM (SELECT unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2018-12-01', INTERVAL 1 MONTH)) AS m)),
repos AS (SELECT repo_id, min(created_at) AS since FROM issue_rows GROUP BY repo_id),
states AS (SELECT repo_id, issue_number, month,
                  coalesce(max({{'t': created_at, 'i': id, 'l': line, 's': issue_state}}) FILTER (WHERE created_at < month_start).s
                           = 'open', false) AS before,
                  coalesce(max({{'t': created_at, 'i': id, 'l': line, 's': issue_state}}) FILTER (WHERE created_at < month_end).s
                           = 'open', false) AS after
           FROM issue_rows CROSS JOIN ends GROUP BY ALL)
SELECT repo_id, month, count(*) FILTER (WHERE after AND NOT before)::BIGINT AS opened,
       count(*) FILTER (WHERE before AND NOT after)::BIGINT AS closed, count(*) FILTER (WHERE after)::BIGINT AS open_issues
FROM states JOIN repos USING (repo_id) JOIN ends USING (month)
WHERE since < month_end GROUP BY repo_id, month
"""
