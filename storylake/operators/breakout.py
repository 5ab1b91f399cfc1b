"""Breakout prediction: from a story's first-day row, will it reach a high score within the next days?

Stories already at the bar on day one are left out: they have nothing left to break out to. A logistic regression
(Spark MLlib, trained distributed in the JVM) learns from stories that were followed to the end before a cut-off
date and is judged on those first seen on or after it. Stories in between, whose outcome was not known at the cut-off, are
scored but belong to neither part.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

HIGH_SCORE = 300
FOLLOW_DAYS = 7
FEATURES = ["log_score", "log_comments", "log_replies", "score_per_hour", "age_hours", "has_rank", "rank_value",
            "title_chars", "is_self_post", "log_text_chars"]


def first_day_rows(stories: DataFrame, high_score: int = HIGH_SCORE, follow_days: int = FOLLOW_DAYS) -> DataFrame:
    """One row per story: its features when it was first written, and whether it broke out afterwards.

    Features come from the earliest row of the story's first run date. Stories whose first row was written
    after that date are left out, since its score is no first-day score. So are stories first seen too late to be followed for
    ``follow_days`` days.
    """
    day = F.to_date("run_date")
    written = F.try_to_timestamp("run_ts")
    s = stories.where(F.col("id").isNotNull() & day.isNotNull()).select(
        "id", day.alias("day"), "score", F.struct(
            written.alias("written"), "score", "descendants", "kids_count", "rank", F.length("title").alias("title_chars"),
            (F.coalesce("url", F.lit("")) == "").alias("is_self_post"), F.length("text").alias("text_chars"), "time").alias("row"))
    days = s.groupBy("id", "day").agg(F.max("score").alias("score"), F.min("row").alias("row"))
    first = days.groupBy("id").agg(F.min(F.struct("day", "row")).alias("first"))
    last_day = stories.select(F.max(day)).first()[0]
    later = (days.join(first, "id").where((F.col("day") > F.col("first.day")) & (
        F.datediff("day", F.col("first.day")) <= follow_days)).groupBy("id").agg(F.max(days["score"]).alias("later_peak_score")))
    r = "first.row."
    age_hours = F.coalesce(F.greatest(F.lit(0.0), (F.unix_timestamp(r + "written") - F.col(r + "time")) / 3600.0), F.lit(0.0))
    score = F.coalesce(F.col(r + "score"), F.lit(0)).cast("double")
    number = lambda name: F.coalesce(F.col(r + name), F.lit(0)).cast("double")
    return (
        first.where((F.to_date(r + "written") <= F.col("first.day")) & (
            F.date_add("first.day", follow_days) <= F.lit(last_day)))
        .join(later, "id", "left")
        .select(
            "id", F.date_format("first.day", "yyyy-MM-dd").alias("first_seen"), F.col(r + "score").alias("first_score"),
            "later_peak_score", F.coalesce(F.col("later_peak_score") >= high_score, F.lit(False)).alias("broke_out"),
            F.log1p(F.greatest(score, F.lit(0.0))).alias("log_score"), F.log1p(number("descendants")).alias("log_comments"),
            F.log1p(number("kids_count")).alias("log_replies"), (score / (age_hours + 1.0)).alias("score_per_hour"),
            age_hours.alias("age_hours"), F.col(r + "rank").isNotNull().cast("double").alias("has_rank"),
            number("rank").alias("rank_value"), number("title_chars").alias("title_chars"),
            F.col(r + "is_self_post").cast("double").alias("is_self_post"), F.log1p(number("text_chars")).alias("log_text_chars"))
        .where(F.coalesce(F.col("first_score") < high_score, F.lit(True)))
    )


def _cutoff(rows: DataFrame, train_share: float) -> str:
    """The first-seen date splitting the stories roughly ``train_share`` / rest, in time order."""
    return rows.approxQuantile("_day", [train_share], 0.001)[0]


def breakout_stories(stories: DataFrame, high_score: int = HIGH_SCORE, train_share: float = 0.75) -> DataFrame:
    """Every candidate story with its label, predicted probability and whether it was held out.

    Columns: id, first_seen, first_score, later_peak_score, broke_out, breakout_probability,
    predicted, split ('train', 'test' or 'open').
    """
    rows = first_day_rows(stories, high_score).withColumn(
        "_day", F.datediff(F.to_date("first_seen"), F.to_date(F.lit("1970-01-01"))).cast("double"))
    rows = rows.checkpoint()
    cut = _cutoff(rows, train_share)
    rows = rows.withColumn("split", F.when(F.col("_day") + FOLLOW_DAYS < cut, "train").when(F.col("_day") >= cut, "test").otherwise("open"))
    train = rows.where(F.col("split") == "train")
    positives = train.agg(F.avg(F.col("broke_out").cast("double"))).first()[0] or 0.0
    # Weight classes equally so the rare breakouts are not drowned by the rest.
    w_pos = 0.5 / positives if positives > 0 else 1.0
    w_neg = 0.5 / (1.0 - positives) if positives < 1 else 1.0
    weighted = rows.withColumn("label", F.col("broke_out").cast("double")).withColumn(
        "weight", F.when(F.col("broke_out"), F.lit(w_pos)).otherwise(F.lit(w_neg)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01),
    ]).fit(weighted.where(F.col("split") == "train"))
    scored = model.transform(weighted)
    return scored.select(
        "id", "first_seen", "first_score", "later_peak_score", "broke_out",
        vector_to_array("probability")[1].alias("breakout_probability"),
        (F.col("prediction") == 1.0).alias("predicted"), "split")


def breakout_evaluation(scored: DataFrame) -> DataFrame:
    """Quality of ``breakout_stories`` per split: stories, breakouts, predicted breakouts, precision,
    recall and the area under the ROC curve of the predicted probability.

    Counts are one aggregation; the AUC comes from MLlib's binned evaluator, which reads the scores
    distributed and returns one number per split.
    """
    spark = scored.sparkSession
    counts = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("stories"), F.count_if("broke_out").alias("breakouts"),
        F.count_if("predicted").alias("predicted"), F.count_if(F.col("predicted") & F.col("broke_out")).alias("hits"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="breakout_probability", labelCol="_label")
    labelled = scored.withColumn("_label", F.col("broke_out").cast("double"))
    aucs = []
    for split in ("train", "test", "open"):
        part = labelled.where(F.col("split") == split)
        has_both = part.agg(F.countDistinct("_label")).first()[0] == 2
        aucs.append((split, float(evaluator.evaluate(part)) if has_both else None))
    auc = spark.createDataFrame(aucs, "split string, auc double")
    return counts.join(auc, "split", "left").select(
        "split", "stories", "breakouts", "predicted",
        (F.col("hits") / F.nullif(F.col("predicted"), F.lit(0))).alias("precision"),
        (F.col("hits") / F.nullif(F.col("breakouts"), F.lit(0))).alias("recall"), "auc")
