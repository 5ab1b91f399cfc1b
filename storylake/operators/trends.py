"""How stories change over the dates they are listed: edits, rising words in titles, how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from storylake.operators.reposts import repost_groups

TERM = r"[\p{L}\p{M}\p{N}]+"


def story_history(stories: DataFrame) -> DataFrame:
    """Dated versions of every story's title, link and author.

    A date's state is that of the row written last (ties: greatest title, link, author, null lowest). A version starts where the state
    differs from the story's previous date, nulls being equal, so a state that returns is a new version. Rows without id don't count.
    """
    state = ["title", "url", "author"]
    by_date = Window.partitionBy("id").orderBy("run_date")
    daily = (stories.where("id IS NOT NULL").groupBy("id", "run_date")
             .agg(F.max(F.struct("run_ts", "title", "url", F.col("by").alias("author"))).alias("last"))
             .select("id", "run_date", *(f"last.{c}" for c in state)))
    same = F.lag(F.struct(*state)).over(by_date).eqNullSafe(F.struct(*state))
    return (daily.withColumn("starts", ~same).where("starts")
            .select("id", F.row_number().over(by_date).alias("version"), *state, F.col("run_date").alias("valid_from"),
                    F.lead("run_date").over(by_date).alias("valid_to")))


def headline_terms(stories: DataFrame) -> DataFrame:
    """Per week (its Monday) and word in a title: stories that have it, their share of the week's, and the share the week before.

    Words are runs of Unicode letters, marks and numbers in lower case. The share before is 0 where only the word is missing, and null where
    the whole week is. Every story counts once a week.
    """
    monday = lambda date: F.date_format(F.date_trunc("week", date), "yyyy-MM-dd")
    weekly = stories.where("id IS NOT NULL").select(monday(F.to_date("run_date")).alias("week"), "id", "title")
    totals = weekly.select("week", "id").distinct().groupBy("week").agg(F.count(F.lit(1)).alias("week_stories"))
    terms = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(TERM), F.lit(0)))
    shares = (weekly.select("week", "id", F.explode(terms).alias("term")).distinct()
              .groupBy("week", "term").agg(F.count(F.lit(1)).alias("stories")).join(totals, "week")
              .withColumn("share", F.col("stories") / F.col("week_stories")))
    next_week = F.date_format(F.date_add("week", 7), "yyyy-MM-dd").alias("week")
    before = shares.select(next_week, "term", F.col("share").alias("prev_share"))
    observed = totals.select(next_week, F.lit(0.0).alias("none"))
    return (shares.join(before, ["week", "term"], "left").join(observed, "week", "left")
            .select("week", "term", "stories", "share", F.coalesce("prev_share", "none").alias("prev_share")))


def list_survival(stories: DataFrame) -> DataFrame:
    """Of the stories first seen on a date, how many are listed so many days later, for every date with rows.

    A day on which none is left gives 0. Stories that leave and return count on the days they are there.
    """
    rows = stories.where("id IS NOT NULL").select("id", F.to_date("run_date").alias("date"))
    dates = rows.select("date").distinct()
    last = dates.agg(F.max("date")).first()[0]
    # At most one entry for each date that a story was listed.
    seen = rows.groupBy("id").agg(F.min("date").alias("first_seen"), F.collect_set("date").alias("dates"))
    present = (seen.select("first_seen", F.explode("dates").alias("date"))
               .groupBy("first_seen", "date").agg(F.count(F.lit(1)).alias("present")))
    cohorts = present.where(F.col("date") == F.col("first_seen")).select("first_seen", F.col("present").alias("cohort_size"))
    ages = cohorts.withColumn("date", F.explode(F.sequence("first_seen", F.lit(last), F.expr("INTERVAL 1 DAY")))).join(dates, "date")
    count = F.coalesce("present", F.lit(0).cast("long"))
    return ages.join(present, ["first_seen", "date"], "left").select(
        F.date_format("first_seen", "yyyy-MM-dd").alias("first_seen"), F.datediff("date", "first_seen").alias("age_days"),
        "cohort_size", count.alias("present"), (count / F.col("cohort_size")).alias("present_share"))


def weekly_digest(stories: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best stories of every week (its Monday), none in two weeks; reposts of one another are one story.

    A story stands for its row with the greatest score (ties: the earliest date, then the least id, title, url, author and comments, null
    last) and belongs to that row's week.
    """
    shown = ["title", "url", "by", "descendants"]
    rows = stories.where("id IS NOT NULL AND score IS NOT NULL")
    # The least of these is the best row: inverting its bits turns the order of a score around.
    order = F.struct(F.bitwise_not("score").alias("low"), "run_date", "id", *(
        part for c in shown for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    best = rows.groupBy("id").agg(F.min(order).alias("best")).join(repost_groups(stories).select("id", "group_id"), "id", "left")
    stories = best.groupBy(F.coalesce("group_id", "id").alias("story")).agg(F.min("best").alias("best")).select("best.*")
    place = Window.partitionBy("week").orderBy("low", "id")
    return (stories.withColumn("week", F.date_format(F.date_trunc("week", F.to_date("run_date")), "yyyy-MM-dd"))
            .withColumn("position", F.row_number().over(place)).where(F.col("position") <= k)
            .select("week", "position", "id", "title", "url", F.col("by").alias("author"), F.bitwise_not("low").alias("score"),
                    F.col("descendants").alias("comments")))
