"""Full-text search over issue comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog.operators import flatten
from eventlog.operators.text_search import search, write_index
from eventlog.plans.archive_jobs import COMMENT_ROWS_SQL, events
from eventlog.session import work_path
from eventlog.sources.archives import GOOD_EVENTS_SQL

PHRASES = ["crash on windows", "slow query"]


def index_comments(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Index each comment's latest text in the new folder ``path``."""
    rows = flatten.flatten_issue_comments(events(spark, tables_dir), ("line",))
    latest = rows.groupBy("comment_id").agg(
        F.max(F.struct("created_at", "id", "line", "comment_body", "issue_url")).alias("c"))
    write_index(latest.select(
        F.col("comment_id").alias("text_id"), F.col("c.comment_body").alias("text"), F.col("c.issue_url").alias("label")), path)


def search_comments(spark: SparkSession, path: str, phrases: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best comments for each phrase, from an index written before."""
    return search(spark, path, phrases, k).select(
        "phrase", "rank", F.col("text_id").alias("comment_id"), F.col("label").alias("issue_url"), "score")


def search_issue_comments(spark: SparkSession, tables_dir: str, phrases: list[str] = PHRASES) -> DataFrame:
    """Index all issue comments, then answer ``phrases`` with ten comments each."""
    path = f"{work_path(spark, 'search_issue_comments')}/index"
    index_comments(spark, tables_dir, path)
    return search_comments(spark, path, phrases)


SEARCH_ISSUE_COMMENTS_SQL = rf"""
WITH good AS ({GOOD_EVENTS_SQL}),
comment_rows AS ({COMMENT_ROWS_SQL}),
docs AS (SELECT comment_id, max({{'t': created_at, 'i': id, 'l': line, 'b': comment_body, 'u': issue_url}}) AS c
         FROM comment_rows GROUP BY comment_id),
lists AS (SELECT comment_id, c.u AS issue_url,
                 list_transform(regexp_extract_all(c.b, '[\p{{L}}\p{{Nd}}]+'), lambda w: lower(w)) AS words FROM docs),
totals AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean_words FROM lists),
postings AS (SELECT comment_id, issue_url, len(words) AS w, unnest(words) AS word FROM lists),
counts AS (SELECT comment_id, issue_url, w, word, count(*) AS f FROM postings GROUP BY ALL),
asked AS (SELECT DISTINCT phrase, unnest(string_split(phrase, ' ')) AS word
          FROM (VALUES ('{PHRASES[0]}'), ('{PHRASES[1]}')) p(phrase)),
holders AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
scored AS (SELECT phrase, comment_id, issue_url,
                  round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * w / mean_words))), 4) AS score
           FROM asked JOIN counts USING (word) JOIN holders USING (word) CROSS JOIN totals
           GROUP BY phrase, comment_id, issue_url)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY score DESC, comment_id))::INT AS rank, comment_id, issue_url, score
FROM scored QUALIFY rank <= 10
"""
