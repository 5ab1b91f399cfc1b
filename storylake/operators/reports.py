"""Reports over the story lake.

The lake is a periodic snapshot with grain (run_date, id): a story that stays in the ranked list is
stored again each day, so ``count`` counts story-days and ``sum(score)`` adds repeated observations.
Reports never merge repeated rows. Every top-k report sorts on its key and then on stated tie-breaks,
nulls last, so the cut is deterministic up to rows that are equal in every sort key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from storylake.functions.text import as_date, iso_date



def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _nonempty(c: str) -> Column:
    return F.coalesce(F.col(c) != "", F.lit(False))


def _missing(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("")) == ""


def _shift(date: str, days: int) -> str:
    """ISO date string ``date`` moved by ``days`` days."""
    return (_dt.date.fromisoformat(date) + _dt.timedelta(days=days)).isoformat()


def round_half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero to ``digits`` decimals.

    Computed on the integers themselves (floor((2*scale*|n| + |d|) / (2*|d|))), so 201 / 200 gives
    1.01 with no binary floating-point error. A zero or null denominator gives null.
    """
    scale = 10 ** digits
    n = numerator.cast("long")
    d = denominator.cast("long")
    p = F.abs(n) * (2 * scale) + F.abs(d)
    q = F.abs(d) * 2
    units = ((p - F.pmod(p, q)) / q).cast("long")  # exact: p - pmod(p, q) is a multiple of q
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -units).otherwise(units)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def since(stories: DataFrame, bound: str, prune_partitions: bool = False) -> DataFrame:
    """Rows with ``run_date >= bound`` (ISO strings compare as dates).

    With ``prune_partitions`` the same bound is also applied to the ``year-month-day`` partition
    values, so a partitioned lake scan skips older folders. Use it only on lakes whose folders are
    derived from ``run_date`` (as ``sources.lake.write_lake`` does); a row filed under an older
    folder than its run date would otherwise be skipped.
    """
    out = stories.where(F.col("run_date") >= bound)
    if prune_partitions:
        out = out.where(F.concat_ws("-", "year", "month", "day") >= bound)
    return out


def _date_parts(date: str) -> tuple[str, str, str]:
    y, m, d = date.split("-")
    return y.zfill(4), m.zfill(2), d.zfill(2)


def top_stories(stories: DataFrame, date: str = "2024-01-15", k: int = 10) -> DataFrame:
    """One day's highest-scoring rows with link, author and comment counts.

    Selects the day by its partition columns, so a partitioned lake scan reads that folder only.
    Order: score descending, then id ascending.
    """
    y, m, d = _date_parts(date)
    return (
        stories.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
        .orderBy(_desc("score"), _asc("id"))
        .limit(k)
        .select("id", "title", "url", "domain", F.col("by").alias("author"), "score",
                F.col("descendants").alias("total_comments"), F.col("kids_count").alias("direct_replies"))
    )


def top_headlines(stories: DataFrame, date: str = "2024-01-15", k: int = 10) -> DataFrame:
    """``top_stories`` as short headlines: title, domain, author, score and comments."""
    return top_stories(stories, date, k).select(
        "title", "domain", "author", "score", F.col("total_comments").alias("comments"))


def daily_summary(stories: DataFrame, year: str = "2024", months: Sequence[str] = ("01", "12"),
                  k: int = 30) -> DataFrame:
    """Per run date in the chosen months of one year: rows, mean and best score, total comments.

    Year and month compare as zero-padded strings on the partition columns. Newest ``k`` dates first.
    """
    return (
        stories.where((F.col("year") == year) & F.col("month").isin(list(months)))
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("story_count"), F.avg("score").alias("avg_score"),
             F.max("score").alias("max_score"), F.sum("descendants").alias("total_comments"))
        .orderBy(_desc("run_date"))
        .limit(k)
    )


def top_domains(stories: DataFrame, as_of: str = "2024-01-30", days: int = 7, k: int = 20,
                prune_partitions: bool = False) -> DataFrame:
    """Non-empty domains by total score over run dates from ``as_of - days`` on.

    The window has a lower bound only: dates after ``as_of`` count too. Ties: domain ascending.
    ``prune_partitions``: see ``since``.
    """
    return (
        since(stories, _shift(as_of, -days), prune_partitions).where(_nonempty("domain"))
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("story_count"), F.sum("score").alias("total_score"),
             F.avg("score").alias("avg_score"), F.max("score").alias("best_score"))
        .orderBy(_desc("total_score"), _asc("domain"))
        .limit(k)
    )


def self_posts(stories: DataFrame, min_score: int = 100, k: int = 50) -> DataFrame:
    """Highest-scoring rows without a link (null or empty URL) and ``score > min_score``."""
    return (
        stories.where(_missing("url") & (F.col("score") > min_score))
        .orderBy(_desc("score"), _asc("id"), _asc("run_date"))
        .limit(k)
        .select("id", "title", F.col("by").alias("author"), "score",
                F.col("descendants").alias("comments"), "run_date")
    )


def prolific_authors(stories: DataFrame, min_score: int = 50, k: int = 25) -> DataFrame:
    """Authors with the most rows scoring above ``min_score``. Ties: author ascending."""
    return (
        stories.where((F.col("score") > min_score) & _nonempty("by"))
        .groupBy(F.col("by").alias("author"))
        .agg(F.count(F.lit(1)).alias("stories_in_top"), F.avg("score").alias("avg_score"),
             F.max("score").alias("best_score"), F.sum("descendants").alias("total_comments_generated"))
        .orderBy(_desc("stories_in_top"), _asc("author"))
        .limit(k)
    )


def consistent_authors(stories: DataFrame, min_days: int = 3, k: int = 20) -> DataFrame:
    """Authors present on more than ``min_days`` distinct run dates. Ties: author ascending."""
    return (
        stories.where(_nonempty("by"))
        .groupBy(F.col("by").alias("author"))
        .agg(F.count_distinct("run_date").alias("days_active"), F.count(F.lit(1)).alias("total_stories"),
             F.avg("score").alias("avg_score"))
        .where(F.col("days_active") > min_days)
        .orderBy(_desc("days_active"), _asc("author"))
        .limit(k)
    )


def score_per_comment(stories: DataFrame, min_score: int = 200, k: int = 20) -> DataFrame:
    """Rows with ``score > min_score`` and comments, by points per comment rounded to 2 decimals.

    The order uses the rounded value (201 / 200 gives 1.01), then id and run date ascending.
    """
    return (
        stories.where((F.col("score") > min_score) & (F.col("descendants") > 0))
        .withColumn("score_per_comment", round_half_up(F.col("score"), F.col("descendants"), 2))
        .orderBy(_desc("score_per_comment"), _asc("id"), _asc("run_date"))
        .limit(k)
        .select("id", "title", "domain", "score", F.col("descendants").alias("comments"),
                "score_per_comment", "run_date")
    )


def reply_structure(stories: DataFrame, min_comments: int = 50, k: int = 20) -> DataFrame:
    """Rows with more than ``min_comments`` comments, by direct replies; nested = total - direct."""
    return (
        stories.where(F.col("descendants") > min_comments)
        .orderBy(_desc("kids_count"), _asc("id"), _asc("run_date"))
        .limit(k)
        .select("id", "title", "score", F.col("kids_count").alias("direct_replies"),
                F.col("descendants").alias("total_tree"),
                (F.col("descendants") - F.col("kids_count")).alias("nested_comments"), "run_date")
    )


# Lower edges of the score bands and their labels; the last band is open-ended.
SCORE_EDGES = (50, 100, 200, 500, 1000)


def score_band(score: Column, edges: Sequence[int] = SCORE_EDGES) -> Column:
    """Band label of a score: '0-49', '50-99', ..., 'N+'. Negative scores fall in the first band and
    a null score in the last, as a chain of ``score < edge`` tests does."""
    lows = [0, *edges[:-1]]
    expr = None
    for low, high in zip(lows, edges):
        label = F.lit(f"{low}-{high - 1}")
        expr = F.when(score < high, label) if expr is None else expr.when(score < high, label)
    return expr.otherwise(F.lit(f"{edges[-1]}+"))


def score_buckets(stories: DataFrame, edges: Sequence[int] = SCORE_EDGES) -> DataFrame:
    """Rows and mean comments per score band, ordered by the band's least score (null-only last)."""
    return (
        stories.groupBy(score_band(F.col("score"), edges).alias("score_bucket"))
        .agg(F.count(F.lit(1)).alias("story_count"), F.avg("descendants").alias("avg_comments"),
             F.min("score").alias("_low"))
        .orderBy(_asc("_low"), _asc("score_bucket"))
        .drop("_low")
    )


def domain_velocity(stories: DataFrame, as_of: str = "2024-01-30", min_stories: int = 3,
                    k: int = 20, prune_partitions: bool = False) -> DataFrame:
    """Domains gaining rows this week over last week, with this week's mean score.

    This week is ``run_date >= as_of - 7`` (eight dates with ``as_of`` and no upper bound), last week
    ``as_of - 14`` to ``as_of - 8``, so steady traffic shows a positive delta. Both weeks come from one
    aggregation, so the lake is scanned and shuffled once. Domains need ``min_stories`` rows this week;
    those seen only last week are absent. The mean is rounded half up to 1 decimal.
    ``prune_partitions``: see ``since``.
    """
    this_from, last_from, last_to = _shift(as_of, -7), _shift(as_of, -14), _shift(as_of, -8)
    this_week = F.col("run_date") >= this_from
    last_week = F.col("run_date").between(last_from, last_to)
    return (
        since(stories, last_from, prune_partitions).where(_nonempty("domain"))
        .groupBy("domain")
        .agg(F.count_if(this_week).alias("stories_this_week"),
             F.count_if(last_week).alias("stories_last_week"),
             F.sum(F.when(this_week, F.col("score"))).alias("_sum"),
             F.count(F.when(this_week, F.col("score"))).alias("_n"))
        .where((F.col("stories_this_week") >= min_stories) & (F.col("stories_this_week") > 0))
        .select("domain", "stories_this_week", "stories_last_week",
                (F.col("stories_this_week") - F.col("stories_last_week")).alias("week_delta"),
                round_half_up(F.col("_sum"), F.col("_n"), 1).alias("avg_score_this_week"))
        .orderBy(_desc("week_delta"), _asc("domain"))
        .limit(k)
    )


def daily_top_story(stories: DataFrame, k: int = 30) -> DataFrame:
    """Title, domain and author of each run date's best-scoring row; newest ``k`` dates first.

    All three come from one row: the lowest id among rows with the top score (a null id loses).
    A date whose scores are all null gives nulls. The top score per date is a narrow hash
    aggregate, cut to the newest dates; only rows holding their date's top score go on to the pick of the lowest id.
    """
    tops = stories.groupBy("run_date").agg(F.max("score").alias("top_score")).orderBy(_desc("run_date")).limit(k)
    at_top = stories.join(tops.where(F.col("top_score").isNotNull()), "run_date").where(
        F.col("score") == F.col("top_score"))
    order_key = F.struct(F.col("id").isNull().alias("no_id"), F.col("id"))
    best = at_top.groupBy("run_date").agg(F.min_by(F.struct("title", "domain", "by"), order_key).alias("b"))
    return (
        tops.join(best, "run_date", "left")
        .orderBy(_desc("run_date"))
        .select("run_date", F.col("b.title").alias("top_story"), F.col("b.domain").alias("top_domain"),
                F.col("b.by").alias("top_author"), "top_score")
    )


def quality_audit(stories: DataFrame) -> DataFrame:
    """Per run date, newest first: rows and counts of missing URL, author, title and zero scores.

    Missing means null or exactly ''; a null score is not a zero score.
    """
    return (
        stories.groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(_missing("url")).alias("missing_url"),
             F.count_if(_missing("by")).alias("missing_author"),
             F.count_if(_missing("title")).alias("missing_title"),
             F.count_if(F.col("score") == 0).alias("zero_score"))
        .orderBy(_desc("run_date"))
    )


def repeated_stories(stories: DataFrame, k: int = 20) -> DataFrame:
    """Story IDs present on more than one distinct run date, with first and last date and best score.

    Same-day copies do not qualify. Null ids form one group, as in SQL. Ties: id ascending. Rows are
    first reduced to one per (id, run_date); distinct dates are then a plain count.
    """
    per_day = stories.groupBy("id", "run_date").agg(F.max("score").alias("score"))
    return (
        per_day.groupBy("id")
        .agg(F.count("run_date").alias("run_dates"), F.min(as_date("run_date")).alias("_first"),
             F.max(as_date("run_date")).alias("_last"), F.max("score").alias("max_score"))
        .where(F.col("run_dates") > 1)
        .orderBy(_desc("run_dates"), _asc("id"))
        .limit(k)
        .select("id", "run_dates", iso_date("_first").alias("first_seen"), iso_date("_last").alias("last_seen"),
                "max_score")
    )


__all__ = [
    "consistent_authors", "daily_summary", "daily_top_story", "domain_velocity", "prolific_authors",
    "quality_audit", "repeated_stories", "reply_structure", "round_half_up", "score_buckets",
    "score_per_comment", "self_posts", "top_domains", "top_headlines", "top_stories",
]
