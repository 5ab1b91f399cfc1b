"""Streaming jobs: final results against check SQL, and stop/restart without loss or duplicates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storylake.operators import ingest as OI
from storylake.plans import ingest as I
from storylake.plans import streams as S
from storylake.session import read_table, work_dir
from storylake.streaming import fetch_stream as fs
from tests.compare import assert_same


def test_incremental_load_equals_batch_normalisation(spark, sf001):
    got = S.incremental_load(spark, sf001)
    assert got.select("fetch_id").distinct().count() == got.count()
    assert got.where(~F.col("run_ts").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00$")).count() == 0
    assert_same(got.withColumn("run_ts", F.lit(I.DEFAULT_RUN_TS)), sf001, I.NORMALIZE_STORIES_SQL)


def _land_in_waves(spark, sf001, landing, waves):
    """Split the fetch log into files by landing time, as a landing area would receive them."""
    records = read_table(spark, sf001, "item_fetches")
    cut = records.approxQuantile("fetch_id", [0.5], 0.0)[0]
    first = records.where(F.col("fetch_id") <= cut)
    second = records.where(F.col("fetch_id") > cut)
    # Repeat some records of the first wave in the second, as a re-delivery would.
    second = second.unionByName(first.where(F.col("fetch_id") % 10 == 0))
    parts = [first, second][:waves]
    for i, df in enumerate(parts):
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"wave={i}"))
    return records


def test_incremental_restart_has_no_gap_or_duplicate(spark, sf001):
    base = work_dir(spark, "restart")
    landing = f"{base}/landing"
    _land_in_waves(spark, sf001, landing, 1)
    stream = lambda: fs.read_fetch_stream(spark, landing + "/*", max_files_per_trigger=1)
    fs.start_incremental_load(stream(), f"{base}/out", f"{base}/ck").awaitTermination()
    n_first = fs.read_incremental_stories(spark, f"{base}/out").count()
    records = _land_in_waves(spark, sf001, landing, 2)
    fs.start_incremental_load(stream(), f"{base}/out", f"{base}/ck").awaitTermination()
    got = fs.read_incremental_stories(spark, f"{base}/out")
    expected = OI.normalize_stories(records, "x").count()
    assert 0 < n_first < expected
    assert got.count() == expected == got.select("fetch_id").distinct().count()


def test_run_totals_restart_keeps_counts(spark, sf001):
    base = work_dir(spark, "totals")
    landing = f"{base}/landing"
    _land_in_waves(spark, sf001, landing, 1)
    stream = lambda: fs.read_fetch_stream(spark, landing + "/*", max_files_per_trigger=1)
    fs.start_run_totals(stream(), f"{base}/out", f"{base}/ck").awaitTermination()
    _land_in_waves(spark, sf001, landing, 2)
    fs.start_run_totals(stream(), f"{base}/out", f"{base}/ck").awaitTermination()
    assert_same(spark.read.parquet(f"{base}/out").select("run_date", "story_records", "top_score"), sf001,
                S.STREAM_RUN_TOTALS_SQL)


def test_current_stories_do_not_depend_on_batches(spark, sf001):
    base = work_dir(spark, "current")
    records = read_table(spark, sf001, "item_fetches")
    second = F.unix_seconds("fetched_at")
    early, late = records.select(second.alias("second")).approxQuantile("second", [0.3, 0.7], 0.0)
    stream = lambda: fs.read_fetch_stream(spark, f"{base}/landing/*", max_files_per_trigger=1)
    # The newest records land first; of some, a copy comes in each wave.
    for wave, part in enumerate([second > late, (second > early) & (second <= late), second <= early]):
        records.where(part | (F.col("fetch_id") % 10 == 0)).coalesce(1).write.parquet(f"{base}/landing/wave={wave}")
        if wave != 1:  # the stream stops in between and then finds two waves
            fs.start_current_stories(stream(), f"{base}/out", f"{base}/ck", ids_per_range=50_000).awaitTermination()
    assert_same(fs.read_current_stories(spark, f"{base}/out"), sf001, S.CURRENT_STORIES_SQL)


def test_fetch_windows_count_every_record(spark, sf001):
    got = S.stream_fetch_windows(spark, sf001)
    total = got.agg(F.sum(F.col("fetches") + F.col("late_fetches"))).first()[0]
    assert total == read_table(spark, sf001, "item_fetches").select("fetch_id").distinct().count()
    newest = read_table(spark, sf001, "item_fetches").agg(F.max("landed_at")).first()[0]
    closes = F.col("window_end") + F.expr("INTERVAL 6 HOURS")
    assert got.where(F.col("provisional") != (closes >= F.lit(newest))).count() == 0


@pytest.mark.parametrize("job,columns", [
    (S.incremental_load, ["fetch_id", "id", "title"]), (S.stream_run_totals, ["run_date", "story_records", "top_score"]),
    (S.stream_fetch_windows, ["window_start", "outcome", "fetches", "late_fetches"]),
    (S.stream_new_partitions, ["year", "month", "day", "first_file_at"]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_stream_reads_a_table_in_a_folder_landed_in_any_order(spark, sf001, scratch, job, columns):
    for name in ("item_fetches", "lake_files", "catalog_partitions"):
        table = read_table(spark, sf001, name)
        order = "landed_at" if "landed_at" in table.columns else table.columns[0]
        # The newest records land first.
        table.repartitionByRange(3, F.col(order).desc()).write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda folder: sorted(map(str, job(spark, folder).select(*columns).collect()))
    assert rows(scratch) == rows(sf001)


def test_new_partitions_announced_once_across_restarts(spark, sf001):
    base = work_dir(spark, "announce")
    listing = read_table(spark, sf001, "lake_files")
    catalog = read_table(spark, sf001, "catalog_partitions")
    micros = listing.withColumn("m", F.unix_micros("modified_at").cast("double"))
    cut = micros.approxQuantile("m", [0.5], 0.0)[0]
    first = micros.where(F.col("m") <= cut).drop("m")
    second = micros.where(F.col("m") > cut).drop("m")
    schema = "path string, bytes bigint, modified_at timestamp"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing/*")
        fs.start_new_partitions(stream, catalog, S.LAKE_ROOT, f"{base}/out", f"{base}/ck").awaitTermination()

    first.coalesce(1).write.parquet(f"{base}/landing/wave=0")
    run()
    second.coalesce(1).write.parquet(f"{base}/landing/wave=1")
    run()
    got = fs.read_announced_partitions(spark, f"{base}/out")
    assert got.count() == got.select("year", "month", "day").distinct().count()
    assert_same(got, sf001, S.STREAM_NEW_PARTITIONS_SQL)


def test_quality_audit_restart_keeps_counts(spark, sf001):
    base = work_dir(spark, "quality")
    landing = f"{base}/landing"
    _land_in_waves(spark, sf001, landing, 1)
    stream = lambda: fs.read_fetch_stream(spark, landing + "/*", max_files_per_trigger=1)
    fs.start_quality_audit(stream(), f"{base}/out", f"{base}/ck").awaitTermination()
    _land_in_waves(spark, sf001, landing, 2)
    fs.start_quality_audit(stream(), f"{base}/out", f"{base}/ck").awaitTermination()
    assert_same(spark.read.parquet(f"{base}/out").select(
        "run_date", "total", "missing_url", "missing_author", "missing_title", "zero_score"), sf001,
        S.STREAM_QUALITY_AUDIT_SQL)


def test_incremental_load_quarantines_every_reject(spark, sf001):
    base = work_dir(spark, "quarantine")
    fs.start_incremental_load(S._records(spark, sf001), base,
                              f"{base}/ck").awaitTermination()
    got = spark.read.parquet(f"{base}/quarantine").drop("batch_id")
    assert_same(got.select("fetch_id", "run_id", "run_date", "item_id", "reason"), sf001, I.REJECT_ITEMS_SQL)
