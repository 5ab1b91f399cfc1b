"""End-to-end loads: one run (``ingest_run``) or a range of dates at once (``backfill``).

A load cuts the run's ranked list, takes the run's fetch records from the fetch log (or fetches
them live through ``sources.fetch``), lands them classified (so no later action fetches or parses
again), normalises the stories, quarantines the rest, replaces the date folders in the lake,
registers the partitions in the catalog and writes the manifests last. Loads from the fetch log are
deterministic for a given ``run_ts``: rerunning one gives the same lake.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from storylake.functions.text import day_path
from storylake.operators.fetch_audit import is_late
from storylake.operators.runs import manifest_path
from storylake.operators.ingest import DEFAULT_TOP_N, classify_records, distinct_records, story_rows, top_ids
from storylake.plans.housekeeping import LAKE_ROOT
from storylake.plans.ingest import DEFAULT_RUN_TS, NORMALIZE_STORIES_SQL
from storylake.schemas import PARTITION_COLUMNS, STORY_COLUMNS
from storylake.session import read_fetches, read_table, shared_root, work_dir
from storylake.sources import catalog, lake
from storylake.sources.fetch import Fetcher, fetch_listed


class RunFailed(RuntimeError):
    """The run cannot be loaded: its ranked-list fetch failed or the run is unknown."""


@dataclass(frozen=True)
class LakeLayout:
    """Where a load writes: lake data, manifests and quarantine sit side by side, never inside each other."""

    base: str
    database: str = "storylake"
    table: str = "stories"

    @property
    def lake_root(self) -> str:
        return f"{self.base}/raw/stories"

    @property
    def manifest_root(self) -> str:
        return f"{self.base}/manifests"

    @property
    def quarantine_root(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def loads_root(self) -> str:
        return f"{self.base}/loads"

    @property
    def landing_root(self) -> str:
        return f"{self.base}/landing"


def _run_records(fetches: DataFrame, runs: DataFrame, n: int) -> DataFrame:
    """Fetch records of the given runs: the run's highest attempt, items within its first ``n``
    positions, one row per fetch_id."""
    cut = top_ids(runs, n).where(F.col("item_id").isNotNull()).select("run_id", "item_id").distinct()
    mine = fetches.join(runs.select("run_id"), "run_id", "left_semi")
    top_attempt = mine.groupBy("run_id").agg(F.max("attempt").alias("attempt"))
    return distinct_records(
        mine.join(top_attempt, ["run_id", "attempt"], "left_semi").join(cut, ["run_id", "item_id"], "left_semi"))


def _land(records: DataFrame, root: str) -> DataFrame:
    """Persist the fetched records once, already classified, and continue from the landed copy.

    Every load lands in a folder of its own, so no load sees what another one landed.

    Later steps read the landed kind and typed fields; nothing fetches or parses a body again.
    """
    spark = records.sparkSession
    classified = classify_records(records)
    landing = f"{root}/{uuid.uuid4().hex}"
    (classified.hint("rebalance", "run_date")
     .write.partitionBy("run_date").parquet(landing))
    return spark.read.schema(classified.schema).parquet(landing)


def _split(landed: DataFrame, run_ts: str) -> tuple[DataFrame, DataFrame]:
    stories = story_rows(landed.where(F.col("kind") == "story"), run_ts).drop("fetch_id")
    rejects = landed.where(F.col("kind") != "story").select(
        "fetch_id", "run_id", "run_date", "item_id", F.col("kind").alias("reason"))
    return stories, rejects


def _quarantine(rejects: DataFrame, root: str, loaded: DataFrame) -> None:
    """Replace the quarantined records of the ``loaded`` dates, also where there are none any more."""
    for r in loaded.join(rejects, "run_date", "left_anti").collect():  # one entry for each date
        rejects.drop("run_date").limit(0).write.mode("overwrite").parquet(f"{root}/run_date={r['run_date']}")
    (rejects.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(root))


def _register(spark: SparkSession, layout: LakeLayout, dates: DataFrame) -> None:
    qualified = catalog.register_table(spark, layout.database, layout.table, layout.lake_root)
    y, m, d = (F.substring("run_date", 1, 4), F.substring("run_date", 6, 2), F.substring("run_date", 9, 2))
    parts = dates.select(y.alias("year"), m.alias("month"), d.alias("day"),
                         day_path(layout.lake_root, F.col("run_date")).alias("location"))
    catalog.add_partitions(spark, qualified, parts)


def _live_records(run: DataFrame, fetcher: Fetcher, n: int, max_concurrency: int) -> DataFrame:
    """Fetch the run's first ``n`` listed positions live; one record per position."""
    listed = top_ids(run, n).where(F.col("item_id").isNotNull())
    fetched = fetch_listed(listed, fetcher, max_concurrency=max_concurrency)
    return fetched.select(
        F.monotonically_increasing_id().alias("fetch_id"), "run_id", "run_date", "item_id",
        F.lit(1).alias("attempt"), "fetched_at", F.current_timestamp().alias("landed_at"), "http_status", "error",
        "body")


def ingest_run(spark: SparkSession, rank_lists: DataFrame, fetches: DataFrame | None, run_id: int,
               layout: LakeLayout, run_ts: str, n: int = DEFAULT_TOP_N, fetcher: Fetcher | None = None,
               max_concurrency: int = 20) -> DataFrame:
    """Load one run end to end and return the lake partition of its date after the load.

    Items come from the fetch log ``fetches`` (the run's highest attempt), or, with a ``fetcher``,
    are fetched live with at most ``max_concurrency`` calls in flight; either way the records are
    landed once before anything else reads them. Raises ``RunFailed`` (changing nothing) when the
    run's list fetch failed. With no story the date's folder is still replaced, leaving it empty,
    and the manifest records 0 and 0.
    """
    run = rank_lists.where(F.col("run_id") == run_id)
    found = run.select("run_date", F.col("ids").isNull().alias("failed")).take(1)
    if not found or found[0]["failed"]:
        raise RunFailed(f"run {run_id}: no ranked list to load")
    run_date = found[0]["run_date"]

    records = _live_records(run, fetcher, n, max_concurrency) if fetcher else _run_records(fetches, run, n)
    landed = _land(records, layout.landing_root)
    stories, rejects = _split(landed, run_ts)
    dates = spark.range(1).select(F.lit(run_date).alias("run_date"))
    _quarantine(rejects, layout.quarantine_root, dates)

    lake.replace_day(stories, layout.lake_root, run_date)
    _register(spark, layout, dates)

    # The manifest describes what landed: totals are read back from the date's folder alone.
    written = lake.read_day(spark, layout.lake_root, run_date)
    manifest = written.agg(F.count(F.lit(1)).alias("record_count"),
                           F.coalesce(F.max("score"), F.lit(0).cast("bigint")).alias("top_score")).select(
        F.lit(run_date).alias("run_date"), manifest_path(layout.lake_root, F.lit(run_date)).alias("s3_path"),
        "record_count", "top_score")
    lake.write_manifests(manifest, layout.manifest_root)
    return written.select(*STORY_COLUMNS, *PARTITION_COLUMNS)


def backfill(spark: SparkSession, rank_lists: DataFrame, fetches: DataFrame, date_from: str, date_to: str,
             layout: LakeLayout, run_ts: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Load every run date in ``[date_from, date_to]`` from its latest successful run, in one pass.

    The run of a date is the one whose list was fetched last (ties: highest run_id). All chosen runs
    are loaded together: one landing write, one classification, one lake write that replaces only
    the loaded dates. Dates without a successful run keep their rows. Returns the loaded dates' rows.
    """
    in_range = rank_lists.where(F.col("run_date").between(date_from, date_to))
    return load_runs(latest_runs(in_range), fetches, layout, run_ts, n)


def latest_runs(rank_lists: DataFrame) -> DataFrame:
    """Of every run date the run with a ranked list that was fetched last (ties: highest run_id)."""
    listed = rank_lists.where(F.col("ids").isNotNull())
    chosen = listed.groupBy("run_date").agg(F.max(F.struct("fetched_at", "run_id")).alias("p")).select("p.run_id")
    return listed.join(chosen, "run_id", "left_semi")


def load_runs(runs: DataFrame, fetches: DataFrame, layout: LakeLayout, run_ts: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Load ``runs``, ranked lists of different dates, in one pass and return their dates' rows.

    The lake's mark of which run a date holds comes last. A load that stops before it is simply done again.
    """
    spark = runs.sparkSession
    shared_root(spark)
    landed = _land(_run_records(fetches, runs, n), layout.landing_root)
    stories, rejects = _split(landed, run_ts)
    loaded = runs.select("run_date").distinct()
    _quarantine(rejects, layout.quarantine_root, loaded)

    lake.write_lake(stories, layout.lake_root, mode="overwrite")
    # Dates whose run produced no story still lose their old rows (bounded: one entry per date).
    with_rows = stories.select("run_date").distinct()
    for r in loaded.join(with_rows, "run_date", "left_anti").collect():
        lake.replace_day(stories.limit(0), layout.lake_root, r["run_date"])
    _register(spark, layout, loaded)
    totals = stories.groupBy("run_date").agg(F.count(F.lit(1)).alias("record_count"),
                                             F.max("score").alias("top_score"))
    manifests = loaded.join(totals, "run_date", "left").select(
        "run_date", manifest_path(layout.lake_root, F.col("run_date")).alias("s3_path"),
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("top_score", F.lit(0)).cast("bigint").alias("top_score"))
    lake.write_manifests(manifests, layout.manifest_root)
    (runs.select("run_date", "run_id", "fetched_at").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(layout.loads_root))
    # The loaded folders were just rewritten from their dates, so joining on the partition values
    # returns those dates' rows and lets dynamic partition pruning skip every other folder.
    y, m, d = (F.substring("run_date", 1, 4), F.substring("run_date", 6, 2), F.substring("run_date", 9, 2))
    folders = loaded.select(y.alias("year"), m.alias("month"), d.alias("day"))
    return (lake.read_lake(spark, layout.lake_root).join(folders, PARTITION_COLUMNS, "left_semi")
            .select(*STORY_COLUMNS, *PARTITION_COLUMNS))


def loaded_runs(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """The run that each date of the lake holds (run_date, run_id, fetched_at), by the marks that loads leave."""
    schema = "run_id long, fetched_at timestamp, run_date string"
    try:
        return spark.read.schema(schema).parquet(layout.loads_root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing is loaded yet


def load_pending(spark: SparkSession, rank_lists: DataFrame, fetches: DataFrame, layout: LakeLayout, run_ts: str,
                 n: int = DEFAULT_TOP_N) -> str:
    """Bring a lasting lake up to date with ``rank_lists`` and return the name of its catalog table.

    Runs count in order of their list's fetch, and a later run of a date replaces the earlier one. So only each date's last run is
    loaded, unless the lake holds it already. Stopping after any load and going on later gives the same lake.
    """
    held = loaded_runs(spark, layout).select("run_id")
    pending = latest_runs(rank_lists).join(held, "run_id", "left_anti").checkpoint()
    if not pending.isEmpty():
        load_runs(pending, fetches, layout, run_ts, n)
    table = catalog.register_table(spark, layout.database, layout.table, layout.lake_root)
    catalog.repair_table(spark, table)
    spark.catalog.refreshTable(table)
    return table


def _date_prints(stories: DataFrame, suffix: str) -> DataFrame:
    """Rows of every run date and a sum over them that is equal for equal rows in any order, the time of writing aside."""
    row = F.xxhash64(*(c for c in STORY_COLUMNS if c != "run_ts")).cast("decimal(20, 0)")
    return stories.groupBy("run_date").agg(F.count(F.lit(1)).alias(f"rows_{suffix}"), F.sum(row).alias(f"print_{suffix}"))


def merge_late(spark: SparkSession, fetches: DataFrame, late: DataFrame, rank_lists: DataFrame, layout: LakeLayout, run_ts: str,
               n: int = DEFAULT_TOP_N) -> DataFrame:
    """Bring the dates up to date whose held run has fetch records among ``late`` (run_id), which landed after it was loaded.

    Only dates whose rows change are loaded again; the others keep their files. Records that can't become a story are quarantined either
    way. Returns one row for each changed date: its run and its rows before and after.
    """
    shared_root(spark)
    held = loaded_runs(spark, layout).select("run_id")
    runs = rank_lists.join(held, "run_id", "left_semi").join(late.select("run_id"), "run_id", "left_semi").checkpoint()
    if runs.isEmpty():
        return spark.createDataFrame([], "run_date string, run_id long, rows_before long, rows_after long")
    stories, rejects = _split(_land(_run_records(fetches, runs, n), layout.landing_root), run_ts)
    _quarantine(rejects, layout.quarantine_root, runs.select("run_date"))
    before = _date_prints(lake.read_lake(spark, layout.lake_root).join(runs, "run_date", "left_semi"), "before")
    changed = (runs.select("run_date", "run_id").join(before, "run_date", "left").join(_date_prints(stories, "after"), "run_date", "left")
               .where(~F.col("print_before").eqNullSafe(F.col("print_after")) | ~F.col("rows_before").eqNullSafe(F.col("rows_after")))
               .select("run_date", "run_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after"))).checkpoint())
    if not changed.isEmpty():
        load_runs(runs.join(changed, "run_id", "left_semi"), fetches, layout, run_ts, n)
    return changed


def report_dates(stories: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run date of loaded ``stories``: the run they come from, rows, scores, comments, and missing links and authors."""
    missing = lambda column: F.count_if(F.coalesce(F.col(column), F.lit("")) == "")
    return (stories.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("story_count"), F.avg("score").alias("avg_score"), F.max("score").alias("max_score"),
        F.sum("descendants").alias("total_comments"), missing("url").alias("missing_url"), missing("by").alias("missing_author"))
        .join(runs.select("run_date", "run_id"), "run_date")
        .select("run_date", "run_id", "story_count", "avg_score", "max_score", "total_comments", "missing_url", "missing_author"))


def recover(spark: SparkSession, rank_lists: DataFrame, fetches: DataFrame, manifests: DataFrame, layout: LakeLayout,
            run_ts: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Load the dates again whose latest run never finished, and return their manifests with the run's ID.

    A run has finished if one of ``manifests`` (run_id) names it or the lake is marked as holding it. Other dates keep rows and manifests.
    """
    finished = manifests.select("run_id").union(loaded_runs(spark, layout).select("run_id"))
    unfinished = latest_runs(rank_lists).join(finished, "run_id", "left_anti").checkpoint()
    if unfinished.isEmpty():
        return spark.createDataFrame([], "run_date string, run_id long, s3_path string, record_count long, top_score long")
    load_runs(unfinished, fetches, layout, run_ts, n)
    return lake.read_manifests(spark, layout.manifest_root).join(unfinished.select("run_date", "run_id"), "run_date").select(
        "run_date", "run_id", "s3_path", "record_count", "top_score")


# --- Jobs -----------------------------------------------------------------------------------------

def _latest_run(rank_lists: DataFrame) -> int:
    row = (rank_lists.where(F.col("ids").isNotNull())
           .orderBy(F.col("fetched_at").desc(), F.col("run_id").desc()).select("run_id").take(1))
    if not row:
        raise RunFailed("no run with a ranked list")
    return row[0]["run_id"]


def _layout(spark: SparkSession, base: str | None, name: str) -> LakeLayout:
    base = base or work_dir(spark, name)
    return LakeLayout(base, table="stories_" + hashlib.sha256(base.encode()).hexdigest()[:12])


def daily_ingest(spark: SparkSession, tables_dir: str, run_id: int | None = None, base: str | None = None,
                 run_ts: str = DEFAULT_RUN_TS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Load a run, by default the latest with a ranked list, and return its date's partition.

    ``base`` is the folder of the lake; a fresh one is made where it isn't given.
    """
    lists = read_table(spark, tables_dir, "rank_lists")
    run_id = _latest_run(lists) if run_id is None else int(run_id)
    return ingest_run(spark, lists, read_fetches(spark, tables_dir), run_id, _layout(spark, base, "daily"), run_ts, int(n))


def _loaded_rows_sql(runs_sql: str) -> str:
    """Check SQL: the normalised story rows of the given runs, as the lake holds them after a load."""
    run_fetches = f"""(
        SELECT f.* FROM item_fetches f
        WHERE f.run_id IN (SELECT run_id FROM runs)
          AND f.attempt = (SELECT MAX(g.attempt) FROM item_fetches g WHERE g.run_id = f.run_id)
          AND EXISTS (SELECT 1 FROM (SELECT run_id, unnest(ids[1:200]) AS item_id FROM runs) c
                      WHERE c.run_id = f.run_id AND c.item_id = f.item_id)
    )"""
    normalized = NORMALIZE_STORIES_SQL.replace("item_fetches", run_fetches)
    return f"""
WITH runs AS ({runs_sql}),
normalized AS ({normalized})
SELECT {_STORY_SELECT}, substr(run_date, 1, 4) AS year, substr(run_date, 6, 2) AS month,
       substr(run_date, 9, 2) AS day
FROM normalized
"""


_STORY_SELECT = ", ".join('"by"' if c == "by" else c for c in STORY_COLUMNS)

DAILY_INGEST_SQL = _loaded_rows_sql(
    "SELECT * FROM rank_lists WHERE ids IS NOT NULL ORDER BY fetched_at DESC, run_id DESC LIMIT 1")

BACKFILL_DAYS_SQL = _loaded_rows_sql("""
    SELECT * FROM rank_lists r
    WHERE r.ids IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM rank_lists o
          WHERE o.ids IS NOT NULL AND o.run_date = r.run_date
            AND (o.fetched_at > r.fetched_at OR (o.fetched_at = r.fetched_at AND o.run_id > r.run_id)))""")


def backfill_days(spark: SparkSession, tables_dir: str, date_from: str = "0001-01-01", date_to: str = "9999-12-31",
                  base: str | None = None, run_ts: str = DEFAULT_RUN_TS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Load every run date from ``date_from`` to ``date_to``, by default all, and return their rows."""
    return backfill(spark, read_table(spark, tables_dir, "rank_lists"), read_fetches(spark, tables_dir), date_from, date_to,
                    _layout(spark, base, "backfill"), run_ts, int(n))


_LATEST_RUNS_SQL = """
SELECT run_date, run_id FROM rank_lists WHERE ids IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY run_date ORDER BY fetched_at DESC, run_id DESC) = 1
"""

LOAD_AND_REPORT_SQL = f"""
SELECT s.run_date, r.run_id, CAST(COUNT(*) AS BIGINT) AS story_count, AVG(score) AS avg_score, MAX(score) AS max_score,
       CAST(SUM(descendants) AS BIGINT) AS total_comments,
       CAST(COUNT(*) FILTER (COALESCE(url, '') = '') AS BIGINT) AS missing_url,
       CAST(COUNT(*) FILTER (COALESCE("by", '') = '') AS BIGINT) AS missing_author
FROM ({BACKFILL_DAYS_SQL}) s JOIN ({_LATEST_RUNS_SQL}) r ON r.run_date = s.run_date
GROUP BY s.run_date, r.run_id
"""


def load_and_report(spark: SparkSession, tables_dir: str, base: str | None = None, run_ts: str = DEFAULT_RUN_TS,
                    n: int = DEFAULT_TOP_N) -> DataFrame:
    """Load every run into one lasting lake, then report each date from its catalog table.

    With the ``base`` of an earlier call, only runs that came since are loaded.
    """
    layout = _layout(spark, base, "lasting")
    table = load_pending(spark, read_table(spark, tables_dir, "rank_lists"), read_fetches(spark, tables_dir), layout, run_ts, int(n))
    return report_dates(spark.table(table), loaded_runs(spark, layout))


_ON_TIME_SQL = "(SELECT * FROM item_fetches WHERE epoch_us(landed_at) - epoch_us(fetched_at) <= 3600000000)"
_COMPARED = _STORY_SELECT.replace(", run_ts", "")
MERGE_LATE_FETCHES_SQL = f"""
WITH loaded AS ({BACKFILL_DAYS_SQL.replace("item_fetches", _ON_TIME_SQL)}), complete AS ({BACKFILL_DAYS_SQL}),
gone AS (SELECT {_COMPARED} FROM loaded EXCEPT ALL SELECT {_COMPARED} FROM complete),
come AS (SELECT {_COMPARED} FROM complete EXCEPT ALL SELECT {_COMPARED} FROM loaded)
SELECT run_date, run_id, (SELECT COUNT(*) FROM loaded l WHERE l.run_date = r.run_date) AS rows_before,
       (SELECT COUNT(*) FROM complete c WHERE c.run_date = r.run_date) AS rows_after
FROM ({_LATEST_RUNS_SQL}) r WHERE run_date IN (SELECT run_date FROM gone UNION SELECT run_date FROM come)
"""


def merge_late_fetches(spark: SparkSession, tables_dir: str, base: str | None = None, run_ts: str = DEFAULT_RUN_TS,
                       n: int = DEFAULT_TOP_N, min_delay_seconds: int = 3600) -> DataFrame:
    """Load every run from the records that landed in time, merge the late ones, and report the dates that this changes.

    With the ``base`` of an earlier call, only runs that came since are loaded first.
    """
    layout = _layout(spark, base, "merged")
    lists, fetches = read_table(spark, tables_dir, "rank_lists"), read_fetches(spark, tables_dir)
    late = is_late(min_delay_seconds)
    load_pending(spark, lists, fetches.where(~late), layout, run_ts, int(n))
    return merge_late(spark, fetches, fetches.where(late), lists, layout, run_ts, int(n))


RECOVER_RUNS_SQL = f"""
SELECT r.run_date, r.run_id,
       '{LAKE_ROOT}/year=' || substr(r.run_date, 1, 4) || '/month=' || substr(r.run_date, 6, 2)
           || '/day=' || substr(r.run_date, 9, 2) || '/stories.json' AS s3_path,
       CAST(COUNT(s.run_date) AS BIGINT) AS record_count, COALESCE(MAX(s.score), 0) AS top_score
FROM ({_LATEST_RUNS_SQL}) r LEFT JOIN ({BACKFILL_DAYS_SQL}) s ON r.run_date = s.run_date
WHERE r.run_id NOT IN (SELECT run_id FROM run_manifests)
GROUP BY r.run_date, r.run_id
"""


def recover_runs(spark: SparkSession, tables_dir: str, base: str | None = None, run_ts: str = DEFAULT_RUN_TS,
                 n: int = DEFAULT_TOP_N, root: str = LAKE_ROOT) -> DataFrame:
    """Restart interrupted runs over a lake of the story table, and return the manifests that they were missing.

    ``root`` is the address under which the manifests name the lake. With the ``base`` of an earlier call, its lake is used as it is.
    """
    layout = _layout(spark, base, "recovered")
    if base is None:
        lake.write_lake(read_table(spark, tables_dir, "story_snapshots"), layout.lake_root)
    recovered = recover(spark, read_table(spark, tables_dir, "rank_lists"), read_fetches(spark, tables_dir),
                        read_table(spark, tables_dir, "run_manifests"), layout, run_ts, int(n))
    return recovered.withColumn("s3_path", manifest_path(root, F.col("run_date")))
