"""Approximate reports within their error bounds, and the reader feed payload."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from storylake.operators import sketches
from storylake.plans import reports as R
from storylake.schemas import STORY_COLUMNS
from storylake.session import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact = {r[0]: (r[1], r[2]) for r in read_table(spark, tables_dir, "story_snapshots").groupBy("run_date")
             .agg(F.count(F.lit(1)), F.count_distinct("id")).collect()}
    got = R.approx_distinct_stories(spark, tables_dir).collect()
    assert {r["run_date"] for r in got} == set(exact)
    for r in got:
        rows, distinct = exact[r["run_date"]]
        assert r["lake_rows"] == rows
        assert abs(r["distinct_ids_est"] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_score_quantiles_rank_error(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    scores = {}
    for r in read_table(spark, tables_dir, "story_snapshots").where("score is not null").select("run_date", "score").collect():
        scores.setdefault(r[0], []).append(r[1])
    got = R.score_quantiles(spark, tables_dir).collect()
    assert {r["run_date"] for r in got} == set(scores)
    for r in got:
        s = sorted(scores[r["run_date"]])
        n = len(s)
        assert r["scored_rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ok = [i + 1 for i, x in enumerate(s) if x == v]
            assert ok and min(abs(p - target) for p in ok) <= 0.01 * n + 1e-9


def test_approx_top_domains_bounds(spark, sf001):
    rows = read_table(spark, sf001, "story_snapshots").where("domain is not null and domain <> ''")
    exact = {r[0]: r[1] for r in rows.groupBy("domain").count().collect()}
    total = sum(exact.values())
    got = {r[0]: r[1] for r in R.approx_top_domains(spark, sf001).collect()}
    share = 0.01
    assert {d for d, c in exact.items() if c >= share * total} <= set(got)
    assert all(exact[d] >= share * total / 2 and abs(c - exact[d]) <= share * total / 2 for d, c in got.items())


def test_daily_feed_payload(spark, odd):
    stories = read_table(spark, odd, "story_snapshots")
    feed = {r["run_date"]: r for r in R.daily_feed(spark, odd).collect()}
    by_date = {}
    for r in stories.select(*STORY_COLUMNS).collect():
        by_date.setdefault(r["run_date"], []).append(r.asDict())
    assert set(feed) == set(by_date)
    for d, rows in by_date.items():
        payload = json.loads(feed[d]["payload"])
        assert feed[d]["story_count"] == len(rows) == len(payload)
        assert all(set(o) == set(STORY_COLUMNS) for o in payload)
        key = [(o["score"] is None, -(o["score"] or 0), o["id"] is None, o["id"] or 0) for o in payload]
        assert key == sorted(key)
        canon = lambda xs: sorted(json.dumps(x, sort_keys=True) for x in xs)
        assert canon(payload) == canon(rows)


def test_domain_exactly_at_the_share_stays(spark):
    domains = ["edge.example"] * 7 + [f"d{i}.example" for i in range(93)]
    rows = spark.createDataFrame([(d,) for d in domains], "domain string")
    assert [tuple(r) for r in sketches.approx_top_domains(rows, share=0.07).collect()] == [("edge.example", 7)]
