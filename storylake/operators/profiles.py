"""Lake-wide profiles of stories, authors and domains, grain enforcement and writer-rule checks.

Per-group results are built with aggregations that combine map-side (count, sum, min, max,
max of a struct), so one hot author, domain or story never has to travel whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from storylake.functions.text import as_date, iso_date
from storylake.schemas import STORY_COLUMNS


def _nonempty(c: str):
    return F.coalesce(F.col(c) != "", F.lit(False))


def author_summary(stories: DataFrame) -> DataFrame:
    """Complete activity profile of every non-empty author over the whole lake."""
    return (
        stories.where(_nonempty("by"))
        .groupBy(F.col("by").alias("author"))
        .agg(F.count(F.lit(1)).alias("lake_rows"), F.count_distinct("id").alias("distinct_stories"),
             F.count_distinct("run_date").alias("days_active"), F.avg("score").alias("avg_score"),
             F.max("score").alias("best_score"), F.sum("descendants").alias("total_comments"),
             F.min(as_date("run_date")).alias("_first"), F.max(as_date("run_date")).alias("_last"))
        .select("author", "lake_rows", "distinct_stories", "days_active", "avg_score", "best_score",
                "total_comments", iso_date("_first").alias("first_seen"), iso_date("_last").alias("last_seen"))
    )


def story_lifecycle(stories: DataFrame) -> DataFrame:
    """Per story: first and last date seen, dates present, rows, peak score, score on the last
    date (the greatest there) and peak comments.

    Rows are first reduced to one per (id, run_date); the score of the last date is then a
    ``max_by`` over dates, and every aggregate is fixed-width, so both steps are hash aggregates.
    """
    per_day = (stories.where(F.col("id").isNotNull())
               .groupBy("id", as_date("run_date").alias("d"))
               .agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("score"),
                    F.max("descendants").alias("descendants")))
    return (
        per_day.groupBy("id")
        .agg(F.min("d").alias("_first"), F.max("d").alias("_last"), F.count(F.lit(1)).alias("dates_seen"),
             F.sum("n").alias("lake_rows"), F.max("score").alias("peak_score"),
             F.max_by("score", "d").alias("last_score"), F.max("descendants").alias("peak_comments"))
        .select("id", iso_date("_first").alias("first_seen"), iso_date("_last").alias("last_seen"),
                "dates_seen", "lake_rows", "peak_score", "last_score", "peak_comments")
    )


def day_scores(stories: DataFrame) -> DataFrame:
    """One row per (id, run_date) with the day's greatest score (null if all null)."""
    return (stories.where(F.col("id").isNotNull())
            .groupBy("id", "run_date").agg(F.max("score").alias("score")))


def score_changes(stories: DataFrame) -> DataFrame:
    """Day-over-day score change of each story between consecutive dates it was seen.

    Rows are first reduced to one per (id, run_date); the window then only orders a story's dates.
    """
    w = Window.partitionBy("id").orderBy("run_date")
    return (
        day_scores(stories)
        .select("id", "run_date", "score",
                F.lag("run_date").over(w).alias("prev_run_date"), F.lag("score").over(w).alias("prev_score"))
        .where(F.col("prev_run_date").isNotNull())
        .select("id", "run_date", "score", "prev_run_date", "prev_score",
                (F.col("score") - F.col("prev_score")).alias("score_delta"),
                F.datediff(F.to_date("run_date"), F.to_date("prev_run_date")).cast("int").alias("gap_days"))
    )


def domain_daily_counts(stories: DataFrame) -> DataFrame:
    """Rows, distinct stories and total score per non-empty domain per run date."""
    return (
        stories.where(_nonempty("domain"))
        .groupBy("run_date", "domain")
        .agg(F.count(F.lit(1)).alias("lake_rows"), F.count_distinct("id").alias("distinct_ids"),
             F.sum("score").alias("total_score"))
    )


def top_stories_per_day(stories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring rows of every run date, ranked 1..k (score desc, then id asc).

    A ``row_number() <= k`` filter lets Spark keep only the top k of each date inside every map task
    before the shuffle, so a large date costs no more than k rows per task in the exchange.
    """
    w = Window.partitionBy("run_date").orderBy(F.col("score").desc_nulls_last(), F.col("id").asc_nulls_last())
    return (
        stories.select("run_date", F.row_number().over(w).alias("rank_in_day"), "id", "title", "domain",
                       F.col("by").alias("author"), "score")
        .where(F.col("rank_in_day") <= k)
    )


def same_day_duplicates(stories: DataFrame) -> DataFrame:
    """Stories stored more than once on one run date, and whether the copies are identical.

    Duplicated (run_date, id) keys are found first with a narrow count (a hash aggregate over two
    columns); only their rows are then compared in full. Copies are identical when the least and the
    greatest whole row (as a struct, nulls comparing equal) are the same, so no pairs are formed.
    """
    keys = ["run_date", "id"]
    rows = stories.where(F.col("id").isNotNull())
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    whole = F.struct(*[F.col(c) for c in stories.columns])
    return (
        rows.join(repeated.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("score").alias("distinct_scores"),
             F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
        .select(*keys, "copies", "distinct_scores", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def reply_edges(stories: DataFrame) -> DataFrame:
    """Story-to-reply edges: one row per distinct (run_date, story_id, position, kid_id)."""
    return (
        stories.where(F.col("id").isNotNull())
        .select("run_date", F.col("id").alias("story_id"), F.posexplode("kids").alias("pos", "kid_id"))
        .select("run_date", "story_id", (F.col("pos") + 1).cast("int").alias("position"), "kid_id")
        .distinct()
    )


def dedupe_snapshots(stories: DataFrame) -> DataFrame:
    """Enforce the lake grain: one row per (run_date, id), keeping the latest write.

    The latest ``run_ts`` wins (ISO strings of one format compare as text), then the greatest score
    (null lowest). Rows with a null id are dropped. The pick is one ``max(struct)`` aggregation,
    combined map-side, so the table is shuffled once and a repeated key never travels whole.
    """
    cols = list(stories.columns)
    pick = F.max(F.struct(F.col("run_ts").alias("_ts"), F.col("score").alias("_score"),
                          *[F.col(c) for c in cols]))
    return (
        stories.where(F.col("id").isNotNull())
        .groupBy("run_date", "id").agg(pick.alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )


# Writer invariants checked by lake_rule_violations, as (rule name, predicate that breaks it).
def _rules():
    parts = F.concat_ws("-", "year", "month", "day")
    return [
        ("partition_mismatch", ~parts.eqNullSafe(F.col("run_date"))),
        ("kids_count_mismatch", ~F.col("kids_count").eqNullSafe(F.size("kids").cast("bigint"))),
        ("not_story", ~F.col("type").eqNullSafe(F.lit("story"))),
        ("null_id", F.col("id").isNull()),
    ]


def broken_rules() -> F.Column:
    """Names of the rules that a lake row breaks."""
    return F.array_compact(F.array(*(F.when(pred, F.lit(name)) for name, pred in _rules())))


def lake_rule_violations(stories: DataFrame) -> DataFrame:
    """Rows breaking the writer's own invariants, per run date and rule (only rules with breaks).

    One aggregation counts every rule at once; the counts are then unpivoted to (rule, violations).
    """
    rules = _rules()
    counts = stories.groupBy("run_date").agg(*[F.count_if(pred).alias(name) for name, pred in rules])
    stacked = counts.select(
        "run_date",
        F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations"))
                            for name, _ in rules])).alias("r"))
    return stacked.select("run_date", "r.rule", "r.violations").where(F.col("violations") > 0)


def daily_feed(stories: DataFrame) -> DataFrame:
    """One JSON array payload of each run date's stories for a reader page, with the row count.

    Objects hold the fourteen story fields (nulls as JSON null) ordered by score descending, then
    id ascending, nulls last. The payload of one date is a single value by design, so its size is
    bounded by the rows one day's ranked lists can hold.
    """
    fields = F.struct(*[F.col(c) for c in STORY_COLUMNS])
    key = F.struct(F.col("score").isNull().alias("k1"), (-F.col("score")).alias("k2"),
                   F.col("id").isNull().alias("k3"), F.col("id").alias("k4"), fields.alias("row"))
    return (
        stories.groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("story_count"), F.sort_array(F.collect_list(key)).alias("_rows"))
        .select("run_date", "story_count",
                F.to_json(F.transform("_rows", lambda r: r["row"]), {"ignoreNullFields": "false"}).alias("payload"))
    )


__all__ = [
    "author_summary", "daily_feed", "dedupe_snapshots", "domain_daily_counts", "lake_rule_violations",
    "reply_edges", "same_day_duplicates", "score_changes", "story_lifecycle", "top_stories_per_day",
]


def rank_movement(stories: DataFrame) -> DataFrame:
    """Day-over-day movement of each story in the ranked list, between consecutive dates it was ranked.

    The rank of a story on a date is its best (least) non-null rank there; ``rank_change`` is
    previous rank minus rank, so a climb is positive. Dates without a rank are skipped.
    """
    w = Window.partitionBy("id").orderBy("run_date")
    daily = (stories.where(F.col("id").isNotNull() & F.col("rank").isNotNull())
             .groupBy("id", "run_date").agg(F.min("rank").alias("rank")))
    return (
        daily.select("id", "run_date", "rank", F.lag("run_date").over(w).alias("prev_run_date"),
                     F.lag("rank").over(w).alias("prev_rank"))
        .where(F.col("prev_run_date").isNotNull())
        .select("id", "run_date", "rank", "prev_run_date", "prev_rank",
                (F.col("prev_rank") - F.col("rank")).alias("rank_change"))
    )


def author_domains(stories: DataFrame) -> DataFrame:
    """Per author and domain: rows, the author's rows with a domain, and the domain's share of them.

    Spots single-source accounts. The per-author total is a window over the already aggregated
    (author, domain) rows, so even the busiest author contributes one row per domain to it.
    """
    per_pair = (stories.where(_nonempty("by") & _nonempty("domain"))
                .groupBy(F.col("by").alias("author"), "domain").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("author"))
    return per_pair.select("author", "domain", "rows", total.alias("author_rows"),
                           (F.col("rows") / total).alias("share"))


def domain_share_trend(stories: DataFrame) -> DataFrame:
    """Weekly share of lake rows per non-empty domain, with the change against the domain's previous
    week present (weeks start on Monday)."""
    week = F.date_format(F.date_trunc("week", F.to_date("run_date")), "yyyy-MM-dd")
    per_week = (stories.where(_nonempty("domain"))
                .groupBy(week.alias("week_start"), "domain").agg(F.count(F.lit(1)).alias("rows")))
    # Week totals are one row per week: joining them back keeps every domain's share computation
    # spread over all tasks instead of gathering each week's domains into one window partition.
    totals = per_week.groupBy("week_start").agg(F.sum("rows").alias("_week_rows"))
    shared = per_week.join(totals, "week_start").withColumn("share", F.col("rows") / F.col("_week_rows")).drop(
        "_week_rows")
    w = Window.partitionBy("domain").orderBy("week_start")
    return shared.select("week_start", "domain", "rows", "share",
                         F.lag("week_start").over(w).alias("prev_week_start"),
                         F.lag("share").over(w).alias("prev_share")).withColumn(
        "share_change", F.col("share") - F.col("prev_share"))


def story_reappearances(stories: DataFrame) -> DataFrame:
    """Stories that leave the lake and come back: each return after one or more missing dates.

    One row per (id, back_date) where the previous date the story was seen lies more than one day
    earlier; ``gap_days`` counts the calendar days between the two dates.
    """
    w = Window.partitionBy("id").orderBy("d")
    seen = stories.where(F.col("id").isNotNull()).select("id", as_date("run_date").alias("d")).distinct()
    return (
        seen.select("id", "d", F.lag("d").over(w).alias("prev"))
        .where(F.datediff("d", "prev") > 1)
        .select("id", iso_date("prev").alias("left_date"), iso_date("d").alias("back_date"),
                F.datediff("d", "prev").alias("gap_days"))
    )


def domain_first_seen(stories: DataFrame) -> DataFrame:
    """The first run date each non-empty domain appears in the lake, and its rows in the seven dates
    from then (first date included), to watch new sources arrive.

    Rows are first counted per domain and date, so even the busiest domain has one row per date in the window.
    """
    daily = (stories.where(_nonempty("domain")).groupBy("domain", as_date("run_date").alias("d"))
             .agg(F.count(F.lit(1)).alias("rows")))
    first = F.min("d").over(Window.partitionBy("domain"))
    return (daily.withColumn("first", first).where(F.col("d") < F.date_add("first", 7))
            .groupBy("domain", "first").agg(F.sum("rows").alias("first_week_rows"))
            .select("domain", iso_date("first").alias("first_seen"), "first_week_rows"))


def posting_hours(stories: DataFrame, min_score: int = 200) -> DataFrame:
    """How well stories do by the UTC weekday (1 is Monday) and hour of their submission.

    A story counts once, with its least submission time and its greatest score. ``high_stories`` peak above ``min_score``.
    """
    peaks = stories.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("time").alias("time"), F.max("score").alias("peak"))
    day = F.floor(F.col("time") / 86_400)  # the first day of Unix time was a Thursday
    return (
        peaks.where(F.col("time").isNotNull())
        .groupBy((F.pmod(day + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
                 F.floor(F.pmod("time", F.lit(86_400)) / 3_600).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("stories"), F.avg("peak").alias("avg_peak"),
             F.count_if(F.col("peak") > min_score).alias("high_stories"))
        .withColumn("high_share", F.col("high_stories") / F.col("stories"))
    )
