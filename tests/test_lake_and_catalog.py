"""Lake writer, manifests and catalog behaviour on small built tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storylake.schemas import STORY_COLUMNS
from storylake.sources import catalog, lake

_DDL = ("id long, title string, url string, domain string, by string, score long, descendants long, "
        "kids_count long, kids array<bigint>, text string, time long, type string, run_date string, run_ts string")


def _rows(spark, dates):
    # Story rows made up for the test, with nulls, an empty kids list and a repeated row.
    data = []
    for i, d in enumerate(dates):
        data.append((i, f"t{i}", None, "", None, None if i % 2 else 5, 0, 0, [], "", 1, "story", d, "ts"))
    data.append(data[0])
    return spark.createDataFrame(data, _DDL)


def test_write_keeps_nulls_and_padding(spark, scratch):
    root = os.path.join(scratch, "lake")
    lake.write_lake(_rows(spark, ["2024-01-05", "2023-12-31"]), root)
    assert sorted(f for f in os.listdir(root) if not f.startswith((".", "_"))) == ["year=2023", "year=2024"]
    assert os.listdir(os.path.join(root, "year=2024")) == ["month=01"]
    text = spark.read.text(os.path.join(root, "year=2024/month=01/day=05")).collect()
    assert all('"url":null' in r[0] and '"by":null' in r[0] for r in text)
    back = lake.read_lake(spark, root)
    assert back.count() == 3 and back.schema["month"].dataType.simpleString() == "string"
    assert {r["month"] for r in back.collect()} == {"01", "12"}


def test_read_fails_on_malformed_line(spark, scratch):
    root = os.path.join(scratch, "lake")
    os.makedirs(os.path.join(root, "year=2024/month=01/day=01"))
    with open(os.path.join(root, "year=2024/month=01/day=01/part-0.json"), "w") as f:
        f.write('{"id": 1}\n\n{"id": \n')
    with pytest.raises(Exception):
        lake.read_lake(spark, root).collect()


def test_replace_day_touches_one_folder_even_when_empty(spark, scratch):
    root = os.path.join(scratch, "lake")
    lake.write_lake(_rows(spark, ["2024-01-05", "2024-01-06"]), root)
    other = os.path.join(root, "year=2024/month=01/day=06")
    before = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    lake.replace_day(_rows(spark, ["2024-01-05"]).limit(0), root, "2024-01-05")
    after = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    assert before == after
    back = lake.read_lake(spark, root)
    assert back.where(F.col("run_date") == "2024-01-05").count() == 0
    assert back.where(F.col("run_date") == "2024-01-06").count() == 1


def test_manifest_replaces_only_its_date(spark, scratch):
    root = os.path.join(scratch, "manifests")
    m = "run_date string, s3_path string, record_count long, top_score long"
    lake.write_manifests(spark.createDataFrame([("2024-01-01", "p", 3, 9), ("2024-01-02", "q", 1, 1)], m), root)
    lake.write_manifests(spark.createDataFrame([("2024-01-01", "p", 0, 0)], m), root)
    got = sorted(tuple(r) for r in lake.read_manifests(spark, root).collect())
    assert got == [("2024-01-01", "p", 0, 0), ("2024-01-02", "q", 1, 1)]


def test_evolve_adds_never_drops_and_rejects_type_change(spark, scratch):
    root = os.path.join(scratch, "lake")
    lake.write_lake(_rows(spark, ["2024-01-05"]), root)
    newer = _rows(spark, ["2024-01-25"]).withColumn("rank", F.lit(3).cast("long"))
    lake.write_lake(newer, root)
    name = "evolve_" + os.path.basename(scratch).replace("-", "_")
    q = catalog.register_table(spark, "storylake_test", name, root)
    assert catalog.evolve_schema(spark, q, [root + "/year=*/month=*/day=*"]) == ["rank"]
    assert catalog.evolve_schema(spark, q, [root + "/year=*/month=*/day=*"]) == []
    cols = [r["col_name"] for r in catalog.table_columns(spark, q).orderBy("ordinal").collect()]
    assert cols == [*STORY_COLUMNS, "rank", "year", "month", "day"]
    catalog.repair_table(spark, q)
    t = spark.table(q)
    assert t.count() == 4 and t.where("rank is not null").count() == 2
    bad = _rows(spark, ["2024-02-01"]).withColumn("score", F.lit("high"))
    lake.write_lake(bad, root)
    with pytest.raises(ValueError, match="changed type"):
        catalog.evolve_schema(spark, q, [root + "/year=2024/month=02/day=01"])


def test_register_is_idempotent_and_leaves_data(spark, scratch):
    root = os.path.join(scratch, "lake")
    lake.write_lake(_rows(spark, ["2024-01-05"]), root)
    files = sorted(os.listdir(os.path.join(root, "year=2024/month=01/day=05")))
    name = "reg_" + os.path.basename(scratch).replace("-", "_")
    q = catalog.register_table(spark, "storylake_test", name, root)
    assert spark.table(q).count() == 0  # partitions are not known until repaired
    catalog.repair_table(spark, q)
    catalog.register_table(spark, "storylake_test", name, root)
    assert spark.table(q).count() == 2
    assert sorted(os.listdir(os.path.join(root, "year=2024/month=01/day=05"))) == files


def _listing(spark, root):
    # An object listing of the lake's data files, read from the files themselves.
    return (spark.read.text(root + "/year=*/month=*/day=*").select(F.input_file_name().alias("path")).distinct()
            .select("path", F.lit(1).cast("long").alias("bytes"), F.current_timestamp().alias("modified_at")))


def test_crawl_looks_only_at_new_folders(spark, scratch):
    root = "file://" + os.path.join(scratch, "lake")
    lake.write_lake(_rows(spark, ["2024-01-05"]), root)
    name = "crawl_" + os.path.basename(scratch).replace("-", "_")
    q = catalog.register_table(spark, "storylake_test", name, root)
    first = catalog.crawl_new_partitions(spark, q, _listing(spark, root), root)
    assert [p.rsplit("/", 3)[-3:] for p in first] == [["year=2024", "month=01", "day=05"]]
    assert spark.table(q).count() == 2
    lake.write_lake(_rows(spark, ["2024-01-25"]).withColumn("rank", F.lit(4).cast("long")), root)
    second = catalog.crawl_new_partitions(spark, q, _listing(spark, root), root)
    assert [p.rsplit("/", 1)[-1] for p in second] == ["day=25"]
    t = spark.table(q)
    assert "rank" in t.columns and t.count() == 4 and t.where("rank = 4").count() == 2
    assert catalog.crawl_new_partitions(spark, q, _listing(spark, root), root) == []


def test_parquet_lake_round_trip_and_table(spark, scratch):
    root = os.path.join(scratch, "lake")
    rows = _rows(spark, ["2024-01-05", "2023-12-31"])
    lake.write_lake(rows, root, fmt="parquet", compression="zstd")
    back = lake.read_lake(spark, root, fmt="parquet")
    assert back.count() == 3 and {r["day"] for r in back.collect()} == {"05", "31"}
    lake.replace_day(rows.limit(0), root, "2024-01-05", fmt="parquet")
    assert lake.read_lake(spark, root, fmt="parquet").count() == 1
    name = "pq_" + os.path.basename(scratch).replace("-", "_")
    q = catalog.register_table(spark, "storylake_test", name, root, fmt="parquet")
    catalog.repair_table(spark, q)
    assert spark.table(q).count() == 1


def test_read_day_scans_one_folder(spark, scratch):
    root = os.path.join(scratch, "lake")
    lake.write_lake(_rows(spark, ["2024-01-05", "2024-01-06", "2023-12-31"]), root)
    day = lake.read_day(spark, root, "2024-01-05")
    assert day.count() == 2 and {r["run_date"] for r in day.collect()} == {"2024-01-05"}
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
