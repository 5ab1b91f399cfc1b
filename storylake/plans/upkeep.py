"""Upkeep of a lake in place: merging small files and cleaning rows, over a lake written from the story table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from storylake.operators.ingest import deleted_items
from storylake.session import read_fetches, read_table, work_dir
from storylake.sources import lake, rewrite


def write_hourly(stories: DataFrame, root: str) -> None:
    """Write story rows as a service that adds files every hour does: hours never share a file, and small files stay small."""
    hour = F.substring("run_ts", 1, 13).alias("hour")
    hours = stories.select("run_date", hour).distinct().withColumn(
        "wave", F.row_number().over(Window.partitionBy("run_date").orderBy("hour"))).checkpoint()
    waves = stories.withColumn("hour", hour).join(F.broadcast(hours), ["run_date", "hour"]).drop("hour")
    for wave in range(1, (hours.agg(F.max("wave")).first()[0] or 0) + 1):  # as many as the hours in which one date was written
        lake.write_lake(waves.where(F.col("wave") == wave).drop("wave"), root, compression="gzip", rebalance=False)


def compact_lake(spark: SparkSession, tables_dir: str, target_bytes: int = rewrite.TARGET_BYTES) -> DataFrame:
    """Merge the files of a lake that was written hour by hour, and report files and lines per date folder."""
    root = work_dir(spark, "compacted")
    write_hourly(read_table(spark, tables_dir, "story_snapshots"), root)
    return rewrite.compact_lake(spark, root, int(target_bytes))


CLEAN_LAKE_SQL = """
WITH judged AS (
    SELECT run_date, CASE WHEN (year || '-' || month || '-' || day) IS NOT DISTINCT FROM run_date
                           AND kids_count IS NOT DISTINCT FROM len(kids) AND type IS NOT DISTINCT FROM 'story' THEN id END AS good_id
    FROM story_snapshots
)
SELECT run_date, CAST(COUNT(*) AS BIGINT) AS rows_before, CAST(COUNT(*) - COUNT(good_id) AS BIGINT) AS quarantined,
       CAST(COUNT(good_id) - COUNT(DISTINCT good_id) AS BIGINT) AS duplicates, CAST(COUNT(DISTINCT good_id) AS BIGINT) AS rows_after
FROM judged GROUP BY run_date HAVING COUNT(*) > COUNT(DISTINCT good_id)
"""


def clean_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean a lake of the story table and report the dates that lose rows. The quarantine lies beside the lake."""
    base = work_dir(spark, "cleaned")
    lake.write_lake(read_table(spark, tables_dir, "story_snapshots"), f"{base}/stories", compression="gzip")
    return rewrite.clean_lake(spark, f"{base}/stories", f"{base}/quarantine")


PURGE_DELETED_SQL = """
WITH deleted AS (
    SELECT DISTINCT item_id FROM item_fetches
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_extract(body, '$.deleted')::VARCHAR = 'true' END
)
SELECT run_date, COUNT(DISTINCT item_id) AS stories_removed, COUNT(item_id) AS rows_removed, COUNT(*) - COUNT(item_id) AS rows_left
FROM story_snapshots LEFT JOIN deleted ON id = item_id GROUP BY run_date HAVING COUNT(item_id) > 0
"""


def purge_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take stories that the service marked as deleted out of a lake of the story table, and report the dates that lose rows."""
    base = work_dir(spark, "purged")
    lake.write_lake(read_table(spark, tables_dir, "story_snapshots"), f"{base}/stories", compression="gzip")
    return rewrite.purge_stories(spark, f"{base}/stories", f"{base}/manifests", deleted_items(read_fetches(spark, tables_dir)))
