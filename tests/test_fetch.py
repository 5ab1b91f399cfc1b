"""Live fetching with an injected fetcher: one record per ID, failures as rows, bounded concurrency."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from storylake.operators.ingest import normalize_stories, top_ids
from storylake.sources.fetch import fetch_listed


def _fake_fetcher(item_id: int):
    # Made-up item service for the test: some IDs fail, some time out, one is a comment.
    if item_id % 7 == 0:
        raise ConnectionError("refused")
    if item_id % 5 == 0:
        return None, None, "ReadTimeout: read timed out"
    if item_id % 11 == 0:
        return 503, None, "HTTPError: 503"
    kind = "comment" if item_id % 13 == 0 else "story"
    return 200, json.dumps({"id": item_id, "type": kind, "title": f" item {item_id} ", "score": item_id % 50}), None


@pytest.fixture(scope="module")
def shipped(spark):
    # Ship the package to the Python workers, as a cluster job would with --py-files.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = shutil.make_archive(os.path.join(folder, "storylake"), "zip", root, "storylake")
    spark.sparkContext.addPyFile(archive)
    return spark


def test_fetch_listed_one_record_per_id(shipped):
    spark = shipped
    lists = spark.createDataFrame(
        [(1, "2024-01-15", list(range(100, 160)) + [None]), (2, "2024-01-16", None)],
        "run_id long, run_date string, ids array<bigint>")
    listed = top_ids(lists, 50)
    got = fetch_listed(listed, _fake_fetcher, max_concurrency=4, threads_per_task=2)
    rows = {r["item_id"]: r for r in got.collect()}
    assert sorted(rows) == list(range(100, 150))
    for i, r in rows.items():
        if i % 7 == 0:
            assert r["body"] is None and r["error"].startswith("ConnectionError")
        elif i % 5 == 0:
            assert r["body"] is None and r["http_status"] is None and r["error"].startswith("ReadTimeout")
        elif i % 11 == 0:
            assert r["http_status"] == 503 and r["body"] is None
        else:
            assert r["http_status"] == 200 and json.loads(r["body"])["id"] == i
    assert got.rdd.getNumPartitions() == 2


def test_fetched_records_normalise(shipped):
    spark = shipped
    listed = spark.createDataFrame([(1, "2024-01-15", i) for i in range(100, 140)],
                                   "run_id long, run_date string, item_id long")
    records = fetch_listed(listed, _fake_fetcher).withColumn("fetch_id", F.col("item_id"))
    stories = {r["id"]: r for r in normalize_stories(records, "t").collect()}
    expected = {i for i in range(100, 140) if i % 7 and i % 5 and i % 11 and i % 13}
    assert set(stories) == expected
    assert all(s["title"] == f"item {i}" for i, s in stories.items())


def test_ingest_run_with_live_fetcher(shipped):
    from storylake.plans.daily import LakeLayout, ingest_run
    from storylake.session import work_dir
    from storylake.sources import lake

    spark = shipped
    lists = spark.createDataFrame([(7, "2024-01-15", list(range(100, 130)) + [101])],
                                  "run_id long, run_date string, ids array<bigint>")
    layout = LakeLayout(work_dir(spark, "live"), table="live_fetch")
    out = ingest_run(spark, lists, None, 7, layout, "2024-01-15T06:00:00+00:00", n=50, fetcher=_fake_fetcher)
    ids = sorted(r["id"] for r in out.collect())
    expected = sorted([i for i in range(100, 130) if i % 7 and i % 5 and i % 11 and i % 13] + [101])
    assert ids == expected  # an ID listed twice is fetched and loaded twice
    m = lake.read_manifests(spark, layout.manifest_root).collect()
    assert m[0]["record_count"] == len(expected)
    landed = spark.read.parquet(layout.landing_root)
    assert landed.count() == 31 and landed.select("fetch_id").distinct().count() == 31


def test_uneven_concurrency_stays_within_its_bound(spark):
    listed = spark.range(40).selectExpr("1L AS run_id", "'2024-03-01' AS run_date", "id AS item_id")
    assert fetch_listed(listed, _fake_fetcher, max_concurrency=15, threads_per_task=10).rdd.getNumPartitions() == 1
