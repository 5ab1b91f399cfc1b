"""Streaming jobs over fetch records as they land.

A record can be delivered more than once, and files can arrive in any order and at any delay. Every
``fetch_id`` is therefore remembered for as long as a stream lives; a state store on disk (RocksDB) holds
that set. No record is dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from storylake.operators.ingest import classify_records, given, story_rows
from storylake.operators.partitions import lake_data_files
from storylake.functions.text import strip_ws
from storylake.schemas import FETCH_RECORD_SCHEMA, STORY_COLUMNS, STORY_SCHEMA

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def read_fetch_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Fetch records landing as parquet files in ``folder``.

    ``max_files_per_trigger`` bounds one micro-batch, so a backlog after a stop is worked off in
    several batches. Streams started in the session keep their state on disk.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (spark.readStream.schema(FETCH_RECORD_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def batch_time() -> F.Column:
    """ISO-8601 UTC time of the micro-batch (Spark fixes current_timestamp per batch)."""
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), ISO_UTC)


def unique_records(records: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a fetch record, however far apart they land."""
    return records.dropDuplicates(["fetch_id"])


def _story_rows(classified: DataFrame, run_ts) -> DataFrame:
    return story_rows(classified.where(F.col("kind") == "story"), run_ts)


def start_incremental_load(records: DataFrame, out_root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each micro-batch's story rows under ``out_root/stories`` and its rejects under
    ``out_root/quarantine``; the checkpoint remembers what was read.

    Records are de-duplicated first, so the de-duplication shuffle also spreads the JSON parsing
    over every partition; each batch is classified once and kept while both outputs are written.
    Every batch writes into its own ``batch_id=N`` folder with overwrite, so a batch replayed after a
    failure replaces its own output and nothing is written twice. Lake days are never touched.
    """
    shaped = unique_records(records).withColumn("run_ts", batch_time())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist()
        try:
            stories = _story_rows(classified, F.col("run_ts")).withColumn("batch_id", F.lit(batch_id))
            rejects = classified.where(F.col("kind") != "story").select(
                "fetch_id", "run_id", "run_date", "item_id", F.col("kind").alias("reason"),
                F.lit(batch_id).alias("batch_id"))
            for df, sub in ((stories, "stories"), (rejects, "quarantine")):
                (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(f"{out_root}/{sub}"))
        finally:
            classified.unpersist()

    return (shaped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_incremental_stories(spark: SparkSession, out_root: str) -> DataFrame:
    """Story rows appended by ``start_incremental_load`` so far."""
    return spark.read.parquet(f"{out_root}/stories").drop("batch_id")


_CURRENT_COLUMNS = [*(c for c in STORY_COLUMNS if c not in ("type", "run_ts")), "fetched_at", "fetch_id"]
_CURRENT_SCHEMA = T.StructType(
    [*(f for f in STORY_SCHEMA.fields if f.name in _CURRENT_COLUMNS), T.StructField("fetched_at", T.TimestampType()),
     T.StructField("fetch_id", T.LongType()), T.StructField("batch_id", T.LongType()),
     T.StructField("id_range", T.LongType()), T.StructField("slot", T.IntegerType())])


def _newest(stories: DataFrame) -> DataFrame:
    """The row of every id that was fetched last (ties: greatest fetch_id)."""
    newest = F.max_by(F.struct(*_CURRENT_COLUMNS), F.struct("fetched_at", "fetch_id"))
    return stories.groupBy("id").agg(newest.alias("r")).select("r.*")


def _slots(table: DataFrame) -> DataFrame:
    """Which slot of every range of ids holds its last version."""
    return table.groupBy("id_range").agg(F.max_by("slot", "batch_id").alias("slot"))


def start_current_stories(records: DataFrame, out: str, checkpoint: str, ids_per_range: int = 1 << 22, **trigger) -> StreamingQuery:
    """Keep the newest fetch of every story in a table under ``out``, whatever order records land in.

    The table is divided by ranges of ids, and a batch rewrites only the ranges that its stories are in. Each range has two slots: the new
    version goes where the one before the last was, so a batch that stops halfway leaves the last version whole and is simply done again.
    Repeated records change nothing, so none has to be remembered.
    """
    spark = records.sparkSession
    # Create the table if it is missing (an empty append leaves existing rows alone).
    spark.createDataFrame([], _CURRENT_SCHEMA).write.mode("append").partitionBy("id_range", "slot").parquet(out)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist()
        try:
            stories = story_rows(classified.where(F.col("kind") == "story"), "", "fetched_at").where(F.col("id").isNotNull())
            id_range = F.floor(F.col("id") / ids_per_range).alias("id_range")
            changed = stories.select(id_range).distinct()
            table = (batch.sparkSession.read.schema(_CURRENT_SCHEMA).parquet(out)
                     .where(F.col("batch_id") < batch_id).join(changed, "id_range", "left_semi"))
            held = _slots(table)
            merged = _newest(table.join(held, ["id_range", "slot"], "left_semi").select(*_CURRENT_COLUMNS)
                             .unionByName(stories.select(*_CURRENT_COLUMNS))).withColumn("id_range", id_range)
            free = F.coalesce(1 - F.col("slot"), F.lit(0)).alias("slot")
            (merged.join(held, "id_range", "left").select(*_CURRENT_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"), "id_range", free)
             .hint("rebalance", "id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("id_range", "slot").parquet(out))
        finally:
            classified.unpersist()

    return (records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_current_stories(spark: SparkSession, out: str) -> DataFrame:
    """One row for every story seen so far."""
    table = spark.read.schema(_CURRENT_SCHEMA).parquet(out)
    return table.join(_slots(table), ["id_range", "slot"], "left_semi").select(*_CURRENT_COLUMNS)


def _start_complete(agg: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (agg.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def _classified_unique(records: DataFrame) -> DataFrame:
    # De-duplicate raw records first (its shuffle spreads the parsing), then classify. Callers
    # aggregate with conditions on ``kind`` instead of filtering, so the body is parsed once.
    return classify_records(unique_records(records))


def start_run_totals(records: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running manifest totals per run date: distinct story records and top score (absent = 0).

    Totals live in checkpointed aggregation state; each batch rewrites the small per-date table.
    """
    c = _classified_unique(records)
    story = F.col("kind") == "story"
    agg = (c.groupBy("run_date")
           .agg(F.count_if(story).alias("story_records"),
                F.max(F.when(story, F.coalesce(F.col("score"), F.lit(0).cast("bigint")))).alias("top_score"))
           .where(F.col("story_records") > 0))
    return _start_complete(agg, out, checkpoint, trigger)


def start_quality_audit(records: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """The per-date quality audit over normalised story rows, maintained as records stream in."""
    c = _classified_unique(records)
    story = F.col("kind") == "story"
    agg = (c.groupBy("run_date")
           .agg(F.count_if(story).alias("total"),
                F.count_if(story & (given("url", "") == "")).alias("missing_url"),
                F.count_if(story & (given("by", "") == "")).alias("missing_author"),
                F.count_if(story & (F.coalesce(strip_ws("title"), F.lit("")) == "")).alias("missing_title"),
                F.count_if(story & (given("score", 0) == 0)).alias("zero_score"))
           .where(F.col("total") > 0))
    return _start_complete(agg, out, checkpoint, trigger)


def fetch_outcome() -> F.Column:
    """``ok``, ``timeout`` (no HTTP status), ``server_error`` (5xx) or ``other_error``."""
    return (F.when(F.col("body").isNotNull() & (F.col("http_status") == 200), F.lit("ok"))
            .when(F.col("http_status").isNull(), F.lit("timeout"))
            .when(F.col("http_status").between(500, 599), F.lit("server_error"))
            .otherwise(F.lit("other_error")))


def start_fetch_windows(records: DataFrame, out: str, checkpoint: str, lateness: str = "6 hours",
                        **trigger) -> StreamingQuery:
    """Hourly counts of fetch outcomes by fetch time.

    A record that lands more than ``lateness`` after its window's end is past the cut-off: it counts in
    ``late_fetches`` instead of ``fetches``. This depends on the record alone, not on how files fall into
    batches. A window is ``provisional`` until a record has landed after its cut-off.
    """
    window = F.window("fetched_at", "1 hour")
    late = F.col("landed_at") > F.col("w.end") + F.expr(f"INTERVAL {lateness}")
    counts = (unique_records(records).withColumn("w", window).groupBy("w", fetch_outcome().alias("outcome"))
              .agg(F.count_if(~F.coalesce(late, F.lit(False))).alias("fetches"), F.count_if(late).alias("late_fetches"),
                   F.max("landed_at").alias("landed")))
    return _start_complete(counts, out, checkpoint, trigger)


def read_fetch_windows(spark: SparkSession, out: str, lateness: str = "6 hours") -> DataFrame:
    """The windows counted so far."""
    windows = spark.read.parquet(out)
    newest = windows.agg(F.max("landed")).first()[0]
    end = F.col("w.end")
    return windows.select(F.col("w.start").alias("window_start"), end.alias("window_end"), "outcome", "fetches", "late_fetches",
                          (end + F.expr(f"INTERVAL {lateness}") >= F.lit(newest)).alias("provisional"))


_ANNOUNCED_SCHEMA = "year string, month string, day string, location string, first_file_at timestamp, batch_id long"


def start_new_partitions(listing: DataFrame, catalog: DataFrame, root: str, out: str, checkpoint: str,
                         **trigger) -> StreamingQuery:
    """Announce each unregistered date folder once, when its first data file appears in the listing.

    The announcements written so far are the memory: each micro-batch keeps, per new folder, the
    earliest data file it saw, drops folders already announced by earlier batches, and writes the
    rest into its own ``batch_id=N`` folder (overwritten if the batch is replayed). A restart resumes
    from the checkpoint and never announces a folder twice.
    """
    keys = ["year", "month", "day"]
    files = lake_data_files(listing, root).join(catalog.select(*keys), keys, "left_anti")
    location = F.concat(F.lit(root.rstrip("/") + "/year="), F.col("year"), F.lit("/month="), F.col("month"),
                        F.lit("/day="), F.col("day"))

    spark = listing.sparkSession
    # Create the sink if it is missing (an empty append leaves existing announcements alone).
    spark.createDataFrame([], _ANNOUNCED_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(out)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy(*keys).agg(F.min("modified_at").alias("first_file_at"))
        earlier = (batch.sparkSession.read.schema(_ANNOUNCED_SCHEMA).parquet(out)
                   .where(F.col("batch_id") < batch_id).select(*keys))
        (firsts.join(earlier, keys, "left_anti")
         .select(*keys, location.alias("location"), "first_file_at", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    return (files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_announced_partitions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(_ANNOUNCED_SCHEMA).parquet(out).select("year", "month", "day", "location", "first_file_at")
