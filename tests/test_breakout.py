"""Breakout model: held-out ranking quality and label consistency."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storylake.operators.breakout import HIGH_SCORE
from storylake.plans import reports as R


def test_held_out_auc_and_labels(spark, sf001):
    out = R.breakout_stories(spark, sf001).cache()
    assert out.select("id").distinct().count() == out.count()
    test = out.where(F.col("split") == "test").withColumn("label", F.col("broke_out").cast("double"))
    assert test.count() > 0 and test.where("broke_out").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="breakout_probability", labelCol="label").evaluate(test)
    assert auc > 0.8
    # Labels follow the definition: the later peak reaches the bar; first-day scores are below it.
    bad = out.where((F.col("broke_out") != F.coalesce(F.col("later_peak_score") >= HIGH_SCORE, F.lit(False)))
                    | (F.col("first_score") >= HIGH_SCORE))
    assert bad.count() == 0
    # Time split: every training story was first seen before every held-out one.
    bounds = out.groupBy("split").agg(F.min("first_seen").alias("lo"), F.max("first_seen").alias("hi"))
    b = {r["split"]: r for r in bounds.collect()}
    assert b["train"]["hi"] < b["test"]["lo"]


def test_evaluation_summarises_every_split(spark, sf001):
    got = {r["split"]: r for r in R.breakout_evaluation(spark, sf001).collect()}
    assert set(got) == {"train", "test", "open"}
    t = got["test"]
    assert t["stories"] > t["breakouts"] > 0 and 0 <= t["precision"] <= 1 and 0 <= t["recall"] <= 1
    assert t["auc"] > 0.8
