"""A live table of issues, kept current while archive lines stream in.

Under the table's folder lie two things:

* ``rows/batch_id=N``: the issue and comment events of each batch.  Comment ids
  grow with time, so looking up which were seen before reads few of the files.
* The current table, as a snapshot for each batch in one of two alternating slots.

A batch starts from the newest snapshot before it and writes only its own folders,
so repeating it after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog.operators import flatten
from eventlog.sources.archives import good_events, parse_event_lines
from eventlog.streaming.push_stream import latest_before, latest_snapshot, write_snapshot

ISSUE = ["repo_id", "issue_number"]
STATE_SCHEMA = (
    "repo_id bigint, issue_number bigint, "
    "latest struct<created_at: timestamp, id: bigint, text: bigint, repo_name: string, title: string, state: string>, "
    "labelled struct<created_at: timestamp, id: bigint, text: bigint, labels: string>, comments bigint")


def issue_rows(events: DataFrame) -> DataFrame:
    """Issue and comment events in one pass: ``labels`` is null for comments and
    ``comment_id`` for the others.  All else has one place in both payloads."""
    issue, comment = (
        dict(zip([name for name, _ in flatten.table_columns(table)], flatten.flat_columns(table)))
        for table in (flatten.ISSUES, flatten.ISSUE_COMMENT))
    is_issue, is_comment = flatten.routed(flatten.ISSUES), flatten.routed(flatten.ISSUE_COMMENT)
    return events.where(is_issue | is_comment).select(
        "id", "repo_id", issue["repo_name"], "created_at", issue["issue_number"],
        issue["issue_title"].alias("title"), issue["issue_state"].alias("state"),
        F.when(is_issue, issue["labels"]).alias("labels"), F.when(is_comment, comment["comment_id"]).alias("comment_id"),
        "line")


def _newest(rows: DataFrame) -> DataFrame:
    """Per issue, what its latest row and its latest row with labels say.  Equal
    times and ids go by the line's text, of which only a hash is kept."""
    order = ["created_at", "id", "line", F.xxhash64("line").alias("text")]
    return rows.groupBy(*ISSUE).agg(
        F.max(F.struct(*order, "repo_name", "title", "state")).alias("latest"),
        F.max(F.when(F.col("labels").isNotNull(), F.struct(*order, "labels"))).alias("labelled"),
    ).select(*ISSUE, *[F.col(c).dropFields("line").alias(c) for c in ("latest", "labelled")])


def _contested(part: str) -> Column:
    old, new = F.col(f"old.{part}"), F.col(f"new.{part}")
    return F.coalesce((old["created_at"] == new["created_at"]) & (old["id"] == new["id"]) & (old["text"] != new["text"]),
                      F.lit(False))


def _update(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = issue_rows(good_events(parse_event_lines(batch)))
        found.sortWithinPartitions("comment_id").write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")
        stored = spark.read.option("basePath", f"{root}/rows").parquet(f"{root}/rows")
        rows = stored.where(F.col("batch_id") == batch_id)
        old = latest_before(spark, root, batch_id, STATE_SCHEMA)
        new = _newest(rows)

        # One event with two texts, in two batches: only the texts can tell, so
        # these issues are read again from all their rows.
        contested = old.alias("old").join(new.alias("new"), ISSUE).where(
            _contested("latest") | _contested("labelled")).select(*ISSUE)
        states = old.select(*ISSUE, "latest", "labelled")
        if not contested.isEmpty():
            again = _newest(stored.where(F.col("batch_id") <= batch_id).join(contested, ISSUE, "left_semi"))
            states = states.join(contested, ISSUE, "left_anti")
            new = new.join(contested, ISSUE, "left_anti").unionByName(again)

        comments = rows.where("comment_id IS NOT NULL").select(*ISSUE, "comment_id").distinct()
        low, high = comments.agg(F.min("comment_id"), F.max("comment_id")).first()
        if low is not None:
            known = stored.where((F.col("batch_id") < batch_id) & F.col("comment_id").between(low, high))
            comments = comments.join(known, [*ISSUE, "comment_id"], "left_anti")
        counts = old.select(*ISSUE, "comments").unionByName(
            comments.groupBy(*ISSUE).agg(F.count(F.lit(1)).alias("comments")))

        merged = states.unionByName(new).groupBy(*ISSUE).agg(
            F.max("latest").alias("latest"), F.max("labelled").alias("labelled"))
        counts = counts.groupBy(*ISSUE).agg(F.sum("comments").alias("comments"))
        current = merged.join(counts, ISSUE, "left").withColumn("comments", F.coalesce("comments", F.lit(0)))
        write_snapshot(current, root, batch_id)

    return write


def keep_issues_current(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Update the table under ``root`` with each batch of archive lines, in any
    order of arrival.  Read it with :func:`current_issues`."""
    writer = lines.writeStream.foreachBatch(_update(root)).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def current_issues(spark: SparkSession, root: str) -> DataFrame:
    """Each issue's repository name, title, state and time from its latest event,
    labels from its latest issue event (null without one), and distinct comments."""
    return latest_snapshot(spark, root, STATE_SCHEMA).select(
        *ISSUE, "latest.repo_name", "latest.title", "latest.state", "labelled.labels",
        F.col("latest.created_at").alias("updated_at"), "comments")
