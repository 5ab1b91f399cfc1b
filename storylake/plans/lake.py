"""Lake round-trip jobs: write the story table to the lake, read it back, rerun one day, register it.

Each job writes into a fresh folder under the session's shared root (see ``storylake.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storylake.operators import ingest
from storylake.plans.ingest import DEFAULT_RUN_TS, NORMALIZE_STORIES_SQL
from storylake.schemas import PARTITION_COLUMNS, STORY_COLUMNS
from storylake.session import read_fetches, read_table, work_dir
from storylake.sources import catalog, lake

REPLACE_DATE = "2024-01-15"


def _stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "story_snapshots")


def _lake_rows(stories: DataFrame) -> DataFrame:
    """Story rows with partition values taken from ``run_date``, as the writer derives them."""
    return lake.with_partitions(stories.drop(*PARTITION_COLUMNS))


def write_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the story table as NDJSON under year=/month=/day= and report JSON lines per folder."""
    root = work_dir(spark, "lake")
    lake.write_lake(_lake_rows(_stories(spark, tables_dir)), root)
    return lake.lake_lines(spark, root)


WRITE_LAKE_SQL = """
SELECT substr(run_date, 1, 4) AS year, substr(run_date, 6, 2) AS month, substr(run_date, 9, 2) AS day,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM story_snapshots GROUP BY 1, 2, 3
"""


def read_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the story table to a lake, then read it back with the declared schema."""
    root = work_dir(spark, "lake")
    lake.write_lake(_lake_rows(_stories(spark, tables_dir)), root)
    return lake.read_lake(spark, root)


READ_LAKE_SQL = """
SELECT id, title, url, domain, "by", score, descendants, kids_count, kids, text, time, type, run_date, run_ts, rank,
       substr(run_date, 1, 4) AS year, substr(run_date, 6, 2) AS month, substr(run_date, 9, 2) AS day
FROM story_snapshots
"""


def replace_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the story table to a lake, rerun one date from the fetch log, and read the lake back.

    The date's folder is replaced by the date's normalised story records; other dates keep their
    files untouched.
    """
    root = work_dir(spark, "lake")
    lake.write_lake(_lake_rows(_stories(spark, tables_dir)), root)
    fetches = read_fetches(spark, tables_dir).where(F.col("run_date") == REPLACE_DATE)
    rows = ingest.normalize_stories(fetches, DEFAULT_RUN_TS).drop("fetch_id")
    lake.replace_day(rows.withColumn("rank", F.lit(None).cast("bigint")), root, REPLACE_DATE)
    return lake.read_lake(spark, root)


_STORY_SELECT = ", ".join('"by"' if c == "by" else c for c in STORY_COLUMNS)
REPLACE_DAY_SQL = f"""
WITH normalized AS ({NORMALIZE_STORIES_SQL.replace("item_fetches", "(SELECT * FROM item_fetches WHERE run_date = '" + REPLACE_DATE + "')")})
SELECT {_STORY_SELECT}, rank, substr(run_date, 1, 4) AS year, substr(run_date, 6, 2) AS month,
       substr(run_date, 9, 2) AS day
FROM story_snapshots WHERE run_date <> '{REPLACE_DATE}'
UNION ALL
SELECT {_STORY_SELECT}, CAST(NULL AS BIGINT) AS rank, substr(run_date, 1, 4), substr(run_date, 6, 2),
       substr(run_date, 9, 2)
FROM normalized
"""


def register_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the story table to a lake, register it twice (idempotent), and list the table's columns."""
    root = work_dir(spark, "lake")
    lake.write_lake(_lake_rows(_stories(spark, tables_dir)), root)
    name = "stories_" + root.rsplit("-", 1)[-1]
    qualified = catalog.register_table(spark, "storylake", name, root)
    catalog.register_table(spark, "storylake", name, root)
    return catalog.table_columns(spark, qualified)


_TABLE_COLUMNS = [(c, t) for c, t in zip(
    STORY_COLUMNS,
    ["bigint", "string", "string", "string", "string", "bigint", "bigint", "bigint", "array<bigint>", "string",
     "bigint", "string", "string", "string"])]
REGISTER_TABLE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"({i + 1}, '{c}', '{t}', false)" for i, (c, t) in enumerate(_TABLE_COLUMNS)]
    + [f"({len(_TABLE_COLUMNS) + j + 1}, '{p}', 'string', true)" for j, p in enumerate(PARTITION_COLUMNS)]
) + ") AS t(ordinal, col_name, data_type, is_partition)"

