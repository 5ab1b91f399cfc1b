"""Approximate reports that stay cheap at any scale: fixed-size sketches merged map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Relative standard deviation of the HyperLogLog++ distinct counter: 1% keeps every date's estimate
# well inside a 5% error bound (five standard deviations).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most n / QUANTILE_ACCURACY, i.e. 0.01% of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stories(stories: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and an estimate of distinct non-null story IDs per run date (HyperLogLog++)."""
    return stories.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("lake_rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids_est"))


def score_quantiles(stories: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of score per run date (values taken from the data)."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        stories.where(F.col("score").isNotNull())
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("scored_rows"), q.alias("_q"))
        .select("run_date", "scored_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def approx_top_domains(stories: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter domains: every non-empty domain holding at least ``share`` of the rows.

    Counting per domain is a map-side combined aggregation (each task ships one partial count per
    domain it saw), and the threshold comes from the same pass's total, so the counts reported are
    exact, which is within any error bound. Domains below ``share`` of the rows are left out; one that
    holds exactly that share stays, whatever the share's binary rounding.
    """
    counts = (stories.where(F.coalesce(F.col("domain") != "", F.lit(False)))
              .groupBy("domain").agg(F.count(F.lit(1)).alias("rows_est")))
    total = counts.agg(F.sum("rows_est")).scalar()
    return counts.where(F.col("rows_est") >= F.lit(share * (1 - 1e-9)) * total).select("domain", "rows_est")
