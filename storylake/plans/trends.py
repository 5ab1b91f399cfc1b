"""Reports on how stories change over the dates they are listed, each with SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storylake.operators import trends
from storylake.plans.reports import REPOST_GROUPS_SQL
from storylake.session import read_table, shared_root


def story_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every story's dated versions of title, link and author."""
    return trends.story_history(read_table(spark, tables_dir, "story_snapshots"))


STORY_HISTORY_SQL = """
WITH daily AS (
    SELECT id, run_date, title, url, "by" AS author FROM story_snapshots WHERE id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY id, run_date ORDER BY run_ts DESC NULLS LAST, title DESC NULLS LAST,
                               url DESC NULLS LAST, "by" DESC NULLS LAST) = 1
), compared AS (
    SELECT *, ROW_NUMBER() OVER w AS place, LAG(title) OVER w AS old_title, LAG(url) OVER w AS old_url, LAG(author) OVER w AS old_author
    FROM daily WINDOW w AS (PARTITION BY id ORDER BY run_date)
)
SELECT id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, title, url, author, run_date AS valid_from, LEAD(run_date) OVER w AS valid_to
FROM compared
WHERE place = 1 OR title IS DISTINCT FROM old_title OR url IS DISTINCT FROM old_url OR author IS DISTINCT FROM old_author
WINDOW w AS (PARTITION BY id ORDER BY run_date)
"""


def headline_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's stories that have a word in their title, against the week before."""
    return trends.headline_terms(read_table(spark, tables_dir, "story_snapshots"))


HEADLINE_TERMS_SQL = r"""
WITH weekly AS (
    SELECT id, title, CAST(date_trunc('week', CAST(run_date AS DATE)) AS DATE) AS week FROM story_snapshots WHERE id IS NOT NULL
), totals AS (SELECT week, COUNT(DISTINCT id) AS n FROM weekly GROUP BY week),
terms AS (SELECT week, id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+')) AS term FROM weekly),
counts AS (SELECT week, term, COUNT(DISTINCT id) AS stories FROM terms GROUP BY week, term)
SELECT strftime(c.week, '%Y-%m-%d') AS week, c.term, CAST(c.stories AS BIGINT) AS stories, c.stories / t.n AS share,
       CASE WHEN b.n IS NOT NULL THEN COALESCE(p.stories, 0) / b.n END AS prev_share
FROM counts c JOIN totals t ON t.week = c.week LEFT JOIN totals b ON b.week = c.week - 7
LEFT JOIN counts p ON p.week = c.week - 7 AND p.term = c.term
"""


def list_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the stories first seen on a date that are listed on each later date."""
    return trends.list_survival(read_table(spark, tables_dir, "story_snapshots"))


LIST_SURVIVAL_SQL = """
WITH seen AS (SELECT DISTINCT id, CAST(run_date AS DATE) AS date FROM story_snapshots WHERE id IS NOT NULL),
firsts AS (SELECT id, MIN(date) AS first_seen FROM seen GROUP BY id),
cohorts AS (SELECT first_seen, COUNT(*) AS cohort_size FROM firsts GROUP BY first_seen),
present AS (SELECT first_seen, date, COUNT(*) AS present FROM seen JOIN firsts USING (id) GROUP BY first_seen, date)
SELECT strftime(c.first_seen, '%Y-%m-%d') AS first_seen, CAST(d.date - c.first_seen AS INTEGER) AS age_days,
       CAST(c.cohort_size AS BIGINT) AS cohort_size, CAST(COALESCE(p.present, 0) AS BIGINT) AS present,
       COALESCE(p.present, 0) / c.cohort_size AS present_share
FROM cohorts c JOIN (SELECT DISTINCT date FROM seen) d ON d.date >= c.first_seen
LEFT JOIN present p ON p.first_seen = c.first_seen AND p.date = d.date
"""


def weekly_digest(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Every week's best stories for the reader page, reposts counted as one story."""
    shared_root(spark)
    return trends.weekly_digest(read_table(spark, tables_dir, "story_snapshots"), int(k))


WEEKLY_DIGEST_SQL = f"""
WITH best AS (
    SELECT s.* FROM story_snapshots s LEFT JOIN ({REPOST_GROUPS_SQL}) g ON s.id = g.id
    WHERE s.id IS NOT NULL AND score IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY COALESCE(group_id, s.id) ORDER BY score DESC, run_date, s.id, title NULLS LAST,
                               url NULLS LAST, "by" NULLS LAST, descendants NULLS LAST) = 1
)
SELECT strftime(date_trunc('week', CAST(run_date AS DATE)), '%Y-%m-%d') AS week,
       CAST(ROW_NUMBER() OVER (PARTITION BY week ORDER BY score DESC, id) AS INTEGER) AS position,
       id, title, url, "by" AS author, score, descendants AS comments
FROM best QUALIFY position <= 20
"""
