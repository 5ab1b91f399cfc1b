"""End-to-end loads against check SQL, plus the load's side effects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storylake.plans import daily as D
from storylake.session import read_table, work_dir
from storylake.sources import lake
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [(D.daily_ingest, D.DAILY_INGEST_SQL), (D.backfill_days, D.BACKFILL_DAYS_SQL)],
                         ids=["daily_ingest", "backfill_days"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    n = assert_same(job(spark, tables_dir), tables_dir, sql)
    if folder == "sf001":
        assert n > 0


def test_ingest_run_side_effects_and_rerun(spark, sf001):
    lists, fetches = read_table(spark, sf001, "rank_lists"), read_table(spark, sf001, "item_fetches")
    layout = D.LakeLayout(work_dir(spark, "t"), table="side_effects")
    run_id = D._latest_run(lists)
    first = sorted(map(tuple, D.ingest_run(spark, lists, fetches, run_id, layout, "T1").drop("kids").collect()))
    again = sorted(map(tuple, D.ingest_run(spark, lists, fetches, run_id, layout, "T1").drop("kids").collect()))
    assert first == again and first
    manifests = lake.read_manifests(spark, layout.manifest_root).collect()
    assert len(manifests) == 1 and manifests[0]["record_count"] == len(first)
    assert manifests[0]["top_score"] == max(r[5] for r in first)
    rejected = spark.read.parquet(layout.quarantine_root)
    assert rejected.count() > 0 and rejected.where(F.col("reason") == "story").count() == 0
    assert spark.table(f"{layout.database}.{layout.table}").count() == len(first)


def test_empty_rerun_clears_day_and_failed_list_raises(spark, sf001):
    lists, fetches = read_table(spark, sf001, "rank_lists"), read_table(spark, sf001, "item_fetches")
    layout = D.LakeLayout(work_dir(spark, "t"), table="empty_rerun")
    run_id = D._latest_run(lists)
    assert D.ingest_run(spark, lists, fetches, run_id, layout, "T1").count() > 0
    out = D.ingest_run(spark, lists, fetches.limit(0), run_id, layout, "T2")
    assert out.count() == 0
    m = lake.read_manifests(spark, layout.manifest_root).collect()
    assert [(r["record_count"], r["top_score"]) for r in m] == [(0, 0)]
    failed = spark.createDataFrame([(1, "2024-01-01", None)], "run_id long, run_date string, ids array<bigint>")
    with pytest.raises(D.RunFailed):
        D.ingest_run(spark, failed, fetches, 1, layout, "T3")


def test_backfill_rerun_gives_same_lake_and_keeps_other_dates(spark, sf001):
    lists, fetches = read_table(spark, sf001, "rank_lists"), read_table(spark, sf001, "item_fetches")
    layout = D.LakeLayout(work_dir(spark, "t"), table="backfill_rerun")
    outside = spark.createDataFrame(
        # A made-up story row on a date outside the backfill range.
        [(1, "kept", "", "", "a", 1, 0, 0, [], "", 1, "story", "2023-11-30", "old")],
        "id long, title string, url string, domain string, by string, score long, descendants long, "
        "kids_count long, kids array<bigint>, text string, time long, type string, run_date string, run_ts string")
    lake.write_lake(outside, layout.lake_root)

    def snapshot():
        return sorted(lake.read_lake(spark, layout.lake_root).drop("kids").collect(), key=repr)

    D.backfill(spark, lists, fetches, "2023-12-01", "2024-02-29", layout, "T")
    first = snapshot()
    D.backfill(spark, lists, fetches, "2023-12-01", "2024-02-29", layout, "T")
    assert snapshot() == first
    assert [r for r in first if r["run_date"] == "2023-11-30"]
    loaded_dates = {r["run_date"] for r in lists.where(F.col("ids").isNotNull()).select("run_date").collect()}
    manifests = lake.read_manifests(spark, layout.manifest_root).collect()
    assert {m["run_date"] for m in manifests} == loaded_dates
    counts = {}
    for r in first:
        counts[r["run_date"]] = counts.get(r["run_date"], 0) + 1
    assert all(m["record_count"] == counts.get(m["run_date"], 0) for m in manifests)
