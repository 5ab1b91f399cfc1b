"""Streaming jobs run to completion over the input tables.

Each job streams a table, a single file or a folder of them, until everything available is consumed and
returns the sink's content. ``base`` names the folder of checkpoint and sink: a job started again on the same
one continues where it stopped. By default it is a fresh folder under the session's shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storylake.plans.housekeeping import LAKE_ROOT
from storylake.plans.ingest import CLASSIFIED_RECORDS_SQL, NORMALIZE_STORIES_SQL
from storylake.session import read_table, work_dir
from storylake.streaming import fetch_stream as fs

_LISTING_SCHEMA = "path string, bytes bigint, modified_at timestamp"


def _path(tables_dir: str, name: str) -> str:
    # As a pattern, the path matches a single file as well as a folder; a stream takes a plain path for a folder.
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.read_fetch_stream(spark, _path(tables_dir, "item_fetches"))


def incremental_load(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    base = base or work_dir(spark, "incremental")
    fs.start_incremental_load(_records(spark, tables_dir), base, f"{base}/_checkpoint").awaitTermination()
    return fs.read_incremental_stories(spark, base)


def current_stories(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """One up-to-date row for each story, from its newest fetch."""
    base = base or work_dir(spark, "current")
    fs.start_current_stories(_records(spark, tables_dir), f"{base}/out", f"{base}/_checkpoint").awaitTermination()
    return fs.read_current_stories(spark, f"{base}/out")


CURRENT_STORIES_SQL = f"""
SELECT id, title, url, domain, "by", score, descendants, kids_count, kids, text, time, run_date, fetched_at, fetch_id
FROM ({NORMALIZE_STORIES_SQL}) n JOIN (SELECT DISTINCT fetch_id, fetched_at FROM item_fetches) f USING (fetch_id)
WHERE id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def stream_run_totals(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    base = base or work_dir(spark, "run_totals")
    fs.start_run_totals(_records(spark, tables_dir), f"{base}/out", f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out").select("run_date", "story_records", "top_score")


def stream_quality_audit(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    base = base or work_dir(spark, "quality")
    fs.start_quality_audit(_records(spark, tables_dir), f"{base}/out", f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out").select(
        "run_date", "total", "missing_url", "missing_author", "missing_title", "zero_score")


def stream_fetch_windows(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    base = base or work_dir(spark, "fetch_windows")
    fs.start_fetch_windows(_records(spark, tables_dir), f"{base}/out", f"{base}/_checkpoint").awaitTermination()
    return fs.read_fetch_windows(spark, f"{base}/out")


def stream_new_partitions(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    base = base or work_dir(spark, "new_partitions")
    listing = spark.readStream.schema(_LISTING_SCHEMA).parquet(_path(tables_dir, "lake_files"))
    catalog = read_table(spark, tables_dir, "catalog_partitions")
    fs.start_new_partitions(listing, catalog, LAKE_ROOT, f"{base}/out", f"{base}/_checkpoint").awaitTermination()
    return fs.read_announced_partitions(spark, f"{base}/out")


STREAM_NEW_PARTITIONS_SQL = f"""
WITH data_files AS (
    SELECT modified_at,
           regexp_extract(substr(path, {len(LAKE_ROOT) + 2}), '^year=([^/]+)/month=([^/]+)/day=([^/]+)/([^/_.][^/]*)$', 1) AS year,
           regexp_extract(substr(path, {len(LAKE_ROOT) + 2}), '^year=([^/]+)/month=([^/]+)/day=([^/]+)/([^/_.][^/]*)$', 2) AS month,
           regexp_extract(substr(path, {len(LAKE_ROOT) + 2}), '^year=([^/]+)/month=([^/]+)/day=([^/]+)/([^/_.][^/]*)$', 3) AS day
    FROM lake_files
    WHERE starts_with(path, '{LAKE_ROOT}/')
      AND regexp_matches(substr(path, {len(LAKE_ROOT) + 2}), '^year=([^/]+)/month=([^/]+)/day=([^/]+)/([^/_.][^/]*)$')
)
SELECT d.year, d.month, d.day, '{LAKE_ROOT}/year=' || d.year || '/month=' || d.month || '/day=' || d.day AS location,
       MIN(d.modified_at) AS first_file_at
FROM data_files d
WHERE NOT EXISTS (SELECT 1 FROM catalog_partitions c WHERE c.year = d.year AND c.month = d.month AND c.day = d.day)
GROUP BY d.year, d.month, d.day
"""


STREAM_RUN_TOTALS_SQL = f"""
WITH {CLASSIFIED_RECORDS_SQL}
SELECT run_date, CAST(COUNT(*) AS BIGINT) AS story_records,
       COALESCE(MAX(COALESCE(CAST(json_extract(body, '$.score') AS BIGINT), 0)), 0) AS top_score
FROM classified WHERE kind = 'story' GROUP BY run_date
"""

STREAM_QUALITY_AUDIT_SQL = f"""
WITH n AS ({NORMALIZE_STORIES_SQL})
SELECT run_date, CAST(COUNT(*) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN url = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_url,
       CAST(SUM(CASE WHEN "by" = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_author,
       CAST(SUM(CASE WHEN title = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_title,
       CAST(SUM(CASE WHEN score = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_score
FROM n GROUP BY run_date
"""
