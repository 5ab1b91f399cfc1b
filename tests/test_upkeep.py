"""Compaction, cleaning and lasting loads: results, and what a stop in between leaves."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from storylake.operators.ingest import deleted_items
from storylake.plans import daily as D, upkeep as U
from storylake.session import read_table, work_dir
from storylake.sources import lake
from tests.compare import assert_same

DIRTY_DATES = ("2024-01-15", "2024-01-16", "2024-01-17")


def contents(spark, root):
    return Counter(map(str, lake.read_lake(spark, root).collect()))


@pytest.fixture()
def few_dates(spark, odd):
    return read_table(spark, odd, "story_snapshots").where(F.col("run_date").isin(*DIRTY_DATES))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cleaning_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(U.clean_lake(spark, tables_dir), tables_dir, U.CLEAN_LAKE_SQL) > 0


@pytest.mark.parametrize("job, sql", [(D.load_and_report, D.LOAD_AND_REPORT_SQL), (D.recover_runs, D.RECOVER_RUNS_SQL),
                                      (D.merge_late_fetches, D.MERGE_LATE_FETCHES_SQL)],
                         ids=["load_and_report", "recover_runs", "merge_late_fetches"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lasting_loads_match_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_going_on_after_a_stop_gives_the_same_report(spark, sf001):
    lists, fetches = read_table(spark, sf001, "rank_lists"), read_table(spark, sf001, "item_fetches")
    base = work_dir(spark, "t")
    layout = D._layout(spark, base, "t")
    half = lists.orderBy("fetched_at", "run_id").limit(9)
    D.load_pending(spark, half, fetches, layout, "T")
    report = lambda job: sorted(map(str, job.collect()))
    assert report(D.load_and_report(spark, sf001, base=base)) == report(D.load_and_report(spark, sf001))
    # A later run without any fetched item empties its date; one whose list failed changes nothing.
    date = lists.where("ids IS NOT NULL").first().run_date
    later = spark.createDataFrame([(10**9, date, [1]), (10**9 + 1, date, None)], "run_id long, run_date string, ids array<bigint>").withColumn(
        "fetched_at", F.lit("2030-01-01").cast("timestamp"))
    table = D.load_pending(spark, lists.unionByName(later, allowMissingColumns=True), fetches, layout, "T")
    assert spark.table(table).where(F.col("run_date") == date).isEmpty() and not spark.table(table).isEmpty()


def test_recovering_twice_recovers_nothing(spark, sf001):
    base = work_dir(spark, "t")
    layout = D._layout(spark, base, "t")
    lake.write_lake(read_table(spark, sf001, "story_snapshots"), layout.lake_root)
    before = lake.read_lake(spark, layout.lake_root).groupBy("run_date").count()
    before = dict(before.collect())
    recovered = {r.run_date: r.record_count for r in D.recover_runs(spark, sf001, base=base).collect()}
    after = dict(lake.read_lake(spark, layout.lake_root).groupBy("run_date").count().collect())
    assert all(after.get(date, 0) == recovered.get(date, rows) for date, rows in before.items())
    assert D.recover_runs(spark, sf001, base=base).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_purging_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(U.purge_deleted(spark, tables_dir), tables_dir, U.PURGE_DELETED_SQL) > 0


def test_only_true_marks_an_item_as_deleted(spark):
    # Made-up bodies; the third spells the key with an escape.
    bodies = ['{"deleted": true}', '{"id": "x", "deleted":true, "type": 5}', '{"\\u0064eleted": true}', '{"deleted": "true"}', '{"deleted": 1}',
              '{"deleted": null}', '{"dead": true}', '{"a": {"deleted": true}}', '[{"deleted": true}]', '{"deleted": true', '"deleted"', None]
    fetches = spark.createDataFrame(list(enumerate(bodies)), "item_id long, body string")
    assert sorted(r.id for r in deleted_items(fetches).collect()) == [0, 1, 2]


def test_merging_late_records_gives_the_complete_lake(spark, sf001):
    base, whole = work_dir(spark, "t"), work_dir(spark, "t")
    changed = {r.run_date for r in D.merge_late_fetches(spark, sf001, base=base).collect()}
    files = lambda: {r.path: r.modificationTime for r in spark.read.format("binaryFile").load(
        f"{D.LakeLayout(base).lake_root}/year=*/month=*/day=*").select("path", "modificationTime").collect()}
    before = files()
    assert changed and D.merge_late_fetches(spark, sf001, base=base).isEmpty() and files() == before
    D.load_and_report(spark, sf001, base=whole).count()
    assert contents(spark, D.LakeLayout(base).lake_root) == contents(spark, D.LakeLayout(whole).lake_root)
    reasons = lambda root: Counter(map(str, spark.read.parquet(D.LakeLayout(root).quarantine_root).collect()))
    assert reasons(base) == reasons(whole)
