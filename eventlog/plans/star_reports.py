"""Reports over the network of stars and forks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlog.functions.names import owner_last_slash
from eventlog.operators.influence import influence_scores
from eventlog.operators.overlap import most_similar_sets
from eventlog.plans.archive_jobs import events
from eventlog.sources.archives import GOOD_EVENTS_SQL


def related_repos_by_stars(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each starred repository, the ``k`` whose stargazers overlap most with
    its own, by the share of common accounts among those that starred either.

    Every account counts, also one that starred a great many repositories.  A
    related repository has the name of its latest star.
    """
    stars = events(spark, tables_dir).where(F.col("type") == "WatchEvent")
    related = most_similar_sets(stars.select(F.col("repo_id").alias("item"), F.col("actor_id").alias("member")), k)
    names = stars.groupBy(F.col("repo_id").alias("other")).agg(
        F.max(F.struct("created_at", "repo_name"))["repo_name"].alias("related_name"))
    return related.join(names, "other").select(
        F.col("item").alias("repo_id"), "rank", F.col("other").alias("related_repo_id"), "related_name", "shared", "similarity")


def attention_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who starred or forked a repository of whom: ``src`` and ``dst`` logins."""
    seen = events(spark, tables_dir).where(F.col("type").isin("WatchEvent", "ForkEvent"))
    return seen.select(F.col("actor_login").alias("src"), owner_last_slash(F.col("repo_name")).alias("dst")).where(
        "dst != ''")


def account_influence_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by influence: a star or fork of one's repositories counts for more
    when it comes from an influential account that gives few."""
    scores = influence_scores(attention_links(spark, tables_dir))
    return scores.select(F.col("node").alias("login"), "score", "followers")


RELATED_REPOS_BY_STARS_SQL = f"""
WITH good AS ({GOOD_EVENTS_SQL}),
stars AS (SELECT DISTINCT repo_id, actor_id FROM good WHERE type = 'WatchEvent'),
sizes AS (SELECT repo_id, count(*) AS n FROM stars GROUP BY repo_id),
names AS (SELECT repo_id, max({{'t': created_at, 'n': repo_name}}).n AS repo_name FROM good WHERE type = 'WatchEvent'
          GROUP BY repo_id),
pairs AS (SELECT a.repo_id, b.repo_id AS other, count(*) AS shared
          FROM stars a JOIN stars b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id GROUP BY ALL),
scored AS (SELECT p.repo_id, other, shared, shared::DOUBLE / (a.n + b.n - shared) AS similarity
           FROM pairs p JOIN sizes a ON a.repo_id = p.repo_id JOIN sizes b ON b.repo_id = other),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, shared DESC, other) AS rank
           FROM scored)
SELECT r.repo_id, rank::INT AS rank, other AS related_repo_id, repo_name AS related_name, shared::BIGINT AS shared, similarity
FROM ranked r JOIN names n ON n.repo_id = other WHERE rank <= 10
"""
