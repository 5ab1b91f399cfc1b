"""Report jobs over the ``story_snapshots`` lake table, with check SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storylake.operators import breakout, profiles, reports, reposts, sketches
from storylake.session import read_table


def _stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "story_snapshots")


def top_stories(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """One day's highest-scoring rows with link, author and comment counts."""
    return reports.top_stories(_stories(spark, tables_dir), **options)


TOP_STORIES_SQL = """
SELECT id, title, url, domain, "by" AS author, score, descendants AS total_comments,
       kids_count AS direct_replies
FROM story_snapshots
WHERE year = '2024' AND month = '01' AND day = '15'
ORDER BY score DESC NULLS LAST, id ASC NULLS LAST
LIMIT 10
"""


def top_headlines(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """``top_stories`` as short headlines: title, domain, author, score and comments."""
    return reports.top_headlines(_stories(spark, tables_dir), **options)


TOP_HEADLINES_SQL = """
SELECT title, domain, "by" AS author, score, descendants AS comments
FROM story_snapshots
WHERE year = '2024' AND month = '01' AND day = '15'
ORDER BY score DESC NULLS LAST, id ASC NULLS LAST
LIMIT 10
"""


def daily_summary(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Per run date in the chosen months of one year: rows, mean and best score, total comments."""
    return reports.daily_summary(_stories(spark, tables_dir), **options)


DAILY_SUMMARY_SQL = """
SELECT run_date, CAST(COUNT(*) AS BIGINT) AS story_count,
       CAST(SUM(score) AS DOUBLE) / COUNT(score) AS avg_score, MAX(score) AS max_score,
       CAST(SUM(descendants) AS BIGINT) AS total_comments
FROM story_snapshots
WHERE year = '2024' AND month IN ('01', '12')
GROUP BY run_date
ORDER BY run_date DESC
LIMIT 30
"""


def top_domains(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Non-empty domains by total score over run dates from ``as_of - days`` on."""
    return reports.top_domains(_stories(spark, tables_dir), **options)


TOP_DOMAINS_SQL = """
SELECT domain, CAST(COUNT(*) AS BIGINT) AS story_count, CAST(SUM(score) AS BIGINT) AS total_score,
       CAST(SUM(score) AS DOUBLE) / COUNT(score) AS avg_score, MAX(score) AS best_score
FROM story_snapshots
WHERE domain <> '' AND run_date >= '2024-01-23'
GROUP BY domain
ORDER BY total_score DESC NULLS LAST, domain ASC
LIMIT 20
"""


def self_posts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Highest-scoring rows without a link (null or empty URL) and ``score > min_score``."""
    return reports.self_posts(_stories(spark, tables_dir), **options)


SELF_POSTS_SQL = """
SELECT id, title, "by" AS author, score, descendants AS comments, run_date
FROM story_snapshots
WHERE (url IS NULL OR url = '') AND score > 100
ORDER BY score DESC NULLS LAST, id ASC NULLS LAST, run_date ASC NULLS LAST
LIMIT 50
"""


def prolific_authors(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Authors with the most rows scoring above ``min_score``. Ties: author ascending."""
    return reports.prolific_authors(_stories(spark, tables_dir), **options)


PROLIFIC_AUTHORS_SQL = """
SELECT "by" AS author, CAST(COUNT(*) AS BIGINT) AS stories_in_top,
       CAST(SUM(score) AS DOUBLE) / COUNT(score) AS avg_score, MAX(score) AS best_score,
       CAST(SUM(descendants) AS BIGINT) AS total_comments_generated
FROM story_snapshots
WHERE score > 50 AND "by" <> ''
GROUP BY "by"
ORDER BY stories_in_top DESC, author ASC
LIMIT 25
"""


def consistent_authors(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Authors present on more than ``min_days`` distinct run dates. Ties: author ascending."""
    return reports.consistent_authors(_stories(spark, tables_dir), **options)


CONSISTENT_AUTHORS_SQL = """
SELECT "by" AS author, CAST(COUNT(DISTINCT run_date) AS BIGINT) AS days_active,
       CAST(COUNT(*) AS BIGINT) AS total_stories, CAST(SUM(score) AS DOUBLE) / COUNT(score) AS avg_score
FROM story_snapshots
WHERE "by" <> ''
GROUP BY "by"
HAVING COUNT(DISTINCT run_date) > 3
ORDER BY days_active DESC, author ASC
LIMIT 20
"""


def score_per_comment(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Rows with ``score > min_score`` and comments, by points per comment rounded to 2 decimals."""
    return reports.score_per_comment(_stories(spark, tables_dir), **options)


SCORE_PER_COMMENT_SQL = """
SELECT id, title, domain, score, descendants AS comments,
       ((200 * score + descendants) // (2 * descendants)) / 100.0 AS score_per_comment, run_date
FROM story_snapshots
WHERE score > 200 AND descendants > 0
ORDER BY score_per_comment DESC NULLS LAST, id ASC NULLS LAST, run_date ASC NULLS LAST
LIMIT 20
"""


def reply_structure(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Rows with more than ``min_comments`` comments, by direct replies; nested = total - direct."""
    return reports.reply_structure(_stories(spark, tables_dir), **options)


REPLY_STRUCTURE_SQL = """
SELECT id, title, score, kids_count AS direct_replies, descendants AS total_tree,
       descendants - kids_count AS nested_comments, run_date
FROM story_snapshots
WHERE descendants > 50
ORDER BY kids_count DESC NULLS LAST, id ASC NULLS LAST, run_date ASC NULLS LAST
LIMIT 20
"""


def score_buckets(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Rows and mean comments per score band, ordered by the band's least score (null-only last)."""
    return reports.score_buckets(_stories(spark, tables_dir), **options)


SCORE_BUCKETS_SQL = """
SELECT CASE WHEN score < 50 THEN '0-49' WHEN score < 100 THEN '50-99' WHEN score < 200 THEN '100-199'
            WHEN score < 500 THEN '200-499' WHEN score < 1000 THEN '500-999' ELSE '1000+' END AS score_bucket,
       CAST(COUNT(*) AS BIGINT) AS story_count,
       CAST(SUM(descendants) AS DOUBLE) / COUNT(descendants) AS avg_comments
FROM story_snapshots
GROUP BY 1
ORDER BY MIN(score) ASC NULLS LAST
"""


def domain_velocity(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Domains gaining rows this week over last week, with this week's mean score."""
    return reports.domain_velocity(_stories(spark, tables_dir), **options)


def daily_top_story(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Title, domain and author of each run date's best-scoring row; newest ``k`` dates first."""
    return reports.daily_top_story(_stories(spark, tables_dir), **options)


DAILY_TOP_STORY_SQL = """
WITH ranked AS (
    SELECT run_date, title, domain, "by", score,
           ROW_NUMBER() OVER (PARTITION BY run_date ORDER BY score DESC NULLS LAST, id ASC NULLS LAST) AS rn
    FROM story_snapshots WHERE score IS NOT NULL
), dates AS (
    SELECT run_date, MAX(score) AS top_score FROM story_snapshots GROUP BY run_date
)
SELECT d.run_date, r.title AS top_story, r.domain AS top_domain, r."by" AS top_author, d.top_score
FROM dates d LEFT JOIN ranked r ON r.run_date = d.run_date AND r.rn = 1
ORDER BY d.run_date DESC
LIMIT 30
"""


def quality_audit(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Per run date, newest first: rows and counts of missing URL, author, title and zero scores."""
    return reports.quality_audit(_stories(spark, tables_dir), **options)


def repeated_stories(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Story IDs present on more than one distinct run date, with first and last date and best score."""
    return reports.repeated_stories(_stories(spark, tables_dir), **options)


def author_summary(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Complete activity profile of every non-empty author over the whole lake."""
    return profiles.author_summary(_stories(spark, tables_dir), **options)


AUTHOR_SUMMARY_SQL = """
SELECT "by" AS author, CAST(COUNT(*) AS BIGINT) AS lake_rows, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_stories,
       CAST(COUNT(DISTINCT run_date) AS BIGINT) AS days_active,
       CAST(SUM(score) AS DOUBLE) / COUNT(score) AS avg_score, MAX(score) AS best_score,
       CAST(SUM(descendants) AS BIGINT) AS total_comments, MIN(run_date) AS first_seen, MAX(run_date) AS last_seen
FROM story_snapshots
WHERE "by" <> ''
GROUP BY "by"
"""


def story_lifecycle(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Per story: first and last date seen, dates present, rows, peak score, score on the last date
    (the greatest there) and peak comments."""
    return profiles.story_lifecycle(_stories(spark, tables_dir), **options)


STORY_LIFECYCLE_SQL = """
WITH s AS (SELECT * FROM story_snapshots WHERE id IS NOT NULL),
agg AS (
    SELECT id, MIN(run_date) AS first_seen, MAX(run_date) AS last_seen,
           CAST(COUNT(DISTINCT run_date) AS BIGINT) AS dates_seen, CAST(COUNT(*) AS BIGINT) AS lake_rows,
           MAX(score) AS peak_score, MAX(descendants) AS peak_comments
    FROM s GROUP BY id
),
last AS (
    SELECT s.id, MAX(s.score) AS last_score FROM s JOIN agg ON s.id = agg.id AND s.run_date = agg.last_seen
    GROUP BY s.id
)
SELECT agg.id, first_seen, last_seen, dates_seen, lake_rows, peak_score, last.last_score, peak_comments
FROM agg JOIN last USING (id)
"""


def score_changes(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Day-over-day score change of each story between consecutive dates it was seen."""
    return profiles.score_changes(_stories(spark, tables_dir), **options)


SCORE_CHANGES_SQL = """
WITH d AS (
    SELECT id, run_date, MAX(score) AS score FROM story_snapshots WHERE id IS NOT NULL GROUP BY id, run_date
), l AS (
    SELECT id, run_date, score,
           LAG(run_date) OVER (PARTITION BY id ORDER BY run_date) AS prev_run_date,
           LAG(score) OVER (PARTITION BY id ORDER BY run_date) AS prev_score
    FROM d
)
SELECT id, run_date, score, prev_run_date, prev_score, score - prev_score AS score_delta,
       CAST(date_diff('day', CAST(prev_run_date AS DATE), CAST(run_date AS DATE)) AS INTEGER) AS gap_days
FROM l WHERE prev_run_date IS NOT NULL
"""


def domain_daily_counts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Rows, distinct stories and total score per non-empty domain per run date."""
    return profiles.domain_daily_counts(_stories(spark, tables_dir), **options)


DOMAIN_DAILY_COUNTS_SQL = """
SELECT run_date, domain, CAST(COUNT(*) AS BIGINT) AS lake_rows, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(SUM(score) AS BIGINT) AS total_score
FROM story_snapshots
WHERE domain <> ''
GROUP BY run_date, domain
"""


def top_stories_per_day(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The ``k`` highest-scoring rows of every run date, ranked 1..k (score desc, then id asc)."""
    return profiles.top_stories_per_day(_stories(spark, tables_dir), **options)


TOP_STORIES_PER_DAY_SQL = """
SELECT * FROM (
    SELECT run_date,
           CAST(ROW_NUMBER() OVER (PARTITION BY run_date ORDER BY score DESC NULLS LAST, id ASC NULLS LAST) AS INTEGER)
               AS rank_in_day,
           id, title, domain, "by" AS author, score
    FROM story_snapshots
) WHERE rank_in_day <= 10
"""


def same_day_duplicates(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Stories stored more than once on one run date, and whether the copies are identical."""
    return profiles.same_day_duplicates(_stories(spark, tables_dir), **options)


SAME_DAY_DUPLICATES_SQL = """
SELECT run_date, id, CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT score) AS BIGINT) AS distinct_scores,
       COUNT(DISTINCT ROW(id, title, url, domain, "by", score, descendants, kids_count, kids, text, time, type,
                          run_date, run_ts, rank, year, month, day)) = 1 AS identical
FROM story_snapshots
WHERE id IS NOT NULL
GROUP BY run_date, id
HAVING COUNT(*) > 1
"""


def reply_edges(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Story-to-reply edges: one row per distinct (run_date, story_id, position, kid_id)."""
    return profiles.reply_edges(_stories(spark, tables_dir), **options)


REPLY_EDGES_SQL = """
SELECT DISTINCT run_date, story_id, CAST(position AS INTEGER) AS position, kid_id FROM (
    SELECT run_date, id AS story_id, generate_subscripts(kids, 1) AS position, unnest(kids) AS kid_id
    FROM story_snapshots WHERE id IS NOT NULL
)
"""


def dedupe_snapshots(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Enforce the lake grain: one row per (run_date, id), keeping the latest write."""
    return profiles.dedupe_snapshots(_stories(spark, tables_dir), **options)


# Rows tied on run_ts and score are resolved by the greatest whole row, column by column, as the
# Spark job's max(struct) does, so the comparison is exact.

DEDUPE_SNAPSHOTS_SQL = """
SELECT id, title, url, domain, "by", score, descendants, kids_count, kids, text, time, type, run_date, run_ts,
       rank, year, month, day
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY run_date, id
        ORDER BY run_ts DESC, score DESC NULLS LAST, title DESC NULLS LAST, url DESC NULLS LAST,
                 domain DESC NULLS LAST, "by" DESC NULLS LAST, descendants DESC NULLS LAST,
                 kids_count DESC NULLS LAST, kids DESC NULLS LAST, text DESC NULLS LAST, time DESC NULLS LAST,
                 type DESC NULLS LAST, rank DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST,
                 day DESC NULLS LAST) AS rn
    FROM story_snapshots WHERE id IS NOT NULL
) WHERE rn = 1
"""


def lake_rule_violations(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Rows breaking the writer's own invariants, per run date and rule (only rules with breaks)."""
    return profiles.lake_rule_violations(_stories(spark, tables_dir), **options)


LAKE_RULE_VIOLATIONS_SQL = """
SELECT run_date, rule, CAST(COUNT(*) AS BIGINT) AS violations FROM (
    SELECT run_date, 'partition_mismatch' AS rule FROM story_snapshots
        WHERE (year || '-' || month || '-' || day) IS DISTINCT FROM run_date
    UNION ALL
    SELECT run_date, 'kids_count_mismatch' FROM story_snapshots WHERE kids_count IS DISTINCT FROM len(kids)
    UNION ALL
    SELECT run_date, 'not_story' FROM story_snapshots WHERE type IS DISTINCT FROM 'story'
    UNION ALL
    SELECT run_date, 'null_id' FROM story_snapshots WHERE id IS NULL
)
GROUP BY run_date, rule
"""


def daily_feed(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """One JSON array payload of each run date's stories for a reader page, with the row count."""
    return profiles.daily_feed(_stories(spark, tables_dir), **options)


def approx_distinct_stories(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Exact rows and an estimate of distinct non-null story IDs per run date (HyperLogLog++)."""
    return sketches.approx_distinct_stories(_stories(spark, tables_dir), **options)


def score_quantiles(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Approximate median, 90th and 99th percentile of score per run date (values taken from the data)."""
    return sketches.score_quantiles(_stories(spark, tables_dir), **options)


def approx_top_domains(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Heavy-hitter domains: every non-empty domain holding at least ``share`` of the rows."""
    return sketches.approx_top_domains(_stories(spark, tables_dir), **options)


def repost_groups(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """One row per story id whose group holds at least two ids: the group's least id and its size."""
    return reposts.repost_groups(_stories(spark, tables_dir), **options)


# Components by reachability over star edges (each id to its key's least id and back); the
# recursive union stops once no new (id, label) pair appears.
REPOST_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT id, 'url' AS k, url AS v FROM story_snapshots WHERE id IS NOT NULL AND url <> ''
    UNION
    SELECT DISTINCT id, 'title', title FROM story_snapshots WHERE id IS NOT NULL AND title <> ''
), hubs AS (
    SELECT k, v, MIN(id) AS hub FROM links GROUP BY k, v
), edges AS (
    SELECT l.id AS src, h.hub AS dst FROM links l JOIN hubs h USING (k, v)
    UNION
    SELECT h.hub, l.id FROM links l JOIN hubs h USING (k, v)
), reach(id, label) AS (
    SELECT DISTINCT id, id FROM links
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.id
), comp AS (
    SELECT id, MIN(label) AS group_id FROM reach GROUP BY id
), sizes AS (
    SELECT group_id, COUNT(*) AS group_size FROM comp GROUP BY group_id
)
SELECT c.id, c.group_id, CAST(s.group_size AS BIGINT) AS group_size
FROM comp c JOIN sizes s USING (group_id) WHERE s.group_size >= 2
"""


def breakout_stories(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Every candidate story with its label, predicted probability and whether it was held out."""
    return breakout.breakout_stories(_stories(spark, tables_dir), **options)


def rank_movement(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Day-over-day movement of each story in the ranked list, between consecutive dates it was ranked."""
    return profiles.rank_movement(_stories(spark, tables_dir), **options)


RANK_MOVEMENT_SQL = """
WITH d AS (
    SELECT id, run_date, MIN(rank) AS rank FROM story_snapshots
    WHERE id IS NOT NULL AND rank IS NOT NULL GROUP BY id, run_date
), l AS (
    SELECT id, run_date, rank,
           LAG(run_date) OVER (PARTITION BY id ORDER BY run_date) AS prev_run_date,
           LAG(rank) OVER (PARTITION BY id ORDER BY run_date) AS prev_rank
    FROM d
)
SELECT id, run_date, rank, prev_run_date, prev_rank, prev_rank - rank AS rank_change
FROM l WHERE prev_run_date IS NOT NULL
"""


def author_domains(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Per author and domain: rows, the author's rows with a domain, and the domain's share of them."""
    return profiles.author_domains(_stories(spark, tables_dir), **options)


AUTHOR_DOMAINS_SQL = """
WITH p AS (
    SELECT "by" AS author, domain, COUNT(*) AS rows FROM story_snapshots
    WHERE "by" <> '' AND domain <> '' GROUP BY "by", domain
)
SELECT author, domain, CAST(rows AS BIGINT) AS rows, CAST(SUM(rows) OVER (PARTITION BY author) AS BIGINT) AS author_rows,
       rows / SUM(rows) OVER (PARTITION BY author) AS share
FROM p
"""


def domain_share_trend(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Weekly share of lake rows per non-empty domain, with the change against the domain's previous
    week present (weeks start on Monday)."""
    return profiles.domain_share_trend(_stories(spark, tables_dir), **options)


DOMAIN_SHARE_TREND_SQL = """
WITH w AS (
    SELECT strftime(date_trunc('week', CAST(run_date AS DATE)), '%Y-%m-%d') AS week_start, domain, COUNT(*) AS rows
    FROM story_snapshots WHERE domain <> '' GROUP BY 1, 2
), s AS (
    SELECT week_start, domain, rows, rows / SUM(rows) OVER (PARTITION BY week_start) AS share FROM w
)
SELECT week_start, domain, CAST(rows AS BIGINT) AS rows, share,
       LAG(week_start) OVER (PARTITION BY domain ORDER BY week_start) AS prev_week_start,
       LAG(share) OVER (PARTITION BY domain ORDER BY week_start) AS prev_share,
       share - LAG(share) OVER (PARTITION BY domain ORDER BY week_start) AS share_change
FROM s
"""


def story_reappearances(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Stories that leave the lake and come back: each return after one or more missing dates."""
    return profiles.story_reappearances(_stories(spark, tables_dir), **options)


STORY_REAPPEARANCES_SQL = """
WITH seen AS (SELECT DISTINCT id, CAST(run_date AS DATE) AS d FROM story_snapshots WHERE id IS NOT NULL),
l AS (SELECT id, d, LAG(d) OVER (PARTITION BY id ORDER BY d) AS prev FROM seen)
SELECT id, strftime(prev, '%Y-%m-%d') AS left_date, strftime(d, '%Y-%m-%d') AS back_date,
       CAST(date_diff('day', prev, d) AS INTEGER) AS gap_days
FROM l WHERE date_diff('day', prev, d) > 1
"""


def breakout_evaluation(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Quality of ``breakout_stories`` per split: stories, breakouts, predicted breakouts, precision,
    recall and the area under the ROC curve of the predicted probability."""
    return breakout.breakout_evaluation(breakout.breakout_stories(_stories(spark, tables_dir), **options).checkpoint())


def domain_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first run date each non-empty domain appears in the lake, and its rows in its first week."""
    return profiles.domain_first_seen(_stories(spark, tables_dir))


DOMAIN_FIRST_SEEN_SQL = """
WITH r AS (SELECT domain, CAST(run_date AS DATE) AS d FROM story_snapshots WHERE domain <> ''),
f AS (SELECT domain, MIN(d) AS first FROM r GROUP BY domain)
SELECT f.domain, strftime(f.first, '%Y-%m-%d') AS first_seen, CAST(COUNT(*) AS BIGINT) AS first_week_rows
FROM f JOIN r ON r.domain = f.domain AND r.d < f.first + INTERVAL 7 DAY
GROUP BY f.domain, f.first
"""


def posting_hours(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """How well stories do by weekday and hour of submission."""
    return profiles.posting_hours(_stories(spark, tables_dir), **options)
