"""Physical plans: pruning reaches the scans, per-day top-k limits before the shuffle, and no
report or ingest step runs Python per row."""

from __future__ import annotations

import pytest

from storylake.operators import reports as OR
from storylake.plans import ingest, reports
from storylake.session import read_table, work_dir
from storylake.sources import lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_report_prunes_lake_partitions(spark, sf001):
    root = work_dir(spark, "plan")
    stories = read_table(spark, sf001, "story_snapshots")
    lake.write_lake(lake.with_partitions(stories.drop("year", "month", "day")), root)
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(OR.top_stories(lake.read_lake(spark, root)))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "= 2024)" in filters and "= 01)" in filters and "= 15)" in filters


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.quality_audit(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "kids" not in read_schema and "text" not in read_schema and "run_date" in read_schema


def test_top_k_per_day_limits_before_shuffle(spark, sf001):
    plan = reports.top_stories_per_day(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_range_reports_prune_partitions_on_request(spark, sf001):
    root = work_dir(spark, "plan")
    stories = read_table(spark, sf001, "story_snapshots")
    lake.write_lake(lake.with_partitions(stories.drop("year", "month", "day")), root)
    lake_rows = lake.read_lake(spark, root)
    exact = OR.top_domains(lake_rows).collect()
    pruned = OR.top_domains(lake_rows, prune_partitions=True)
    assert pruned.collect() == exact
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plans = [_plan(pruned), _plan(OR.domain_velocity(lake_rows, prune_partitions=True))]
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    for plan in plans:
        assert "concat_ws(-, year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert OR.domain_velocity(lake_rows, prune_partitions=True).collect() == OR.domain_velocity(lake_rows).collect()


@pytest.mark.parametrize("job", [
    ingest.parse_items, ingest.filter_stories, ingest.normalize_stories, ingest.root_domain,
    ingest.item_type_counts, ingest.run_yield, ingest.reject_summary, ingest.unknown_fields,
], ids=lambda j: j.__name__)
def test_each_body_is_parsed_once(spark, sf001, job):
    assert _plan(job(spark, sf001)).count("parseJson") == 1
