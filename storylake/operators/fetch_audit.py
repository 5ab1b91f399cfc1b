"""Audits of the fetch log and the ranked lists: failures, types, schema drift, lateness, yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storylake.functions.items import is_object, parse_body, raw_type, top_level_keys
from storylake.functions.text import as_date, iso_date
from storylake.operators.ingest import (
    DEFAULT_TOP_N, classify_records, distinct_records, fetch_items, reject_items, top_ids,
)
from storylake.schemas import RAW_KEYS


def fetch_failures(fetches: DataFrame) -> DataFrame:
    """Per run: distinct fetch records, failures (null body), timeouts, server errors, failure rate."""
    records = distinct_records(
        fetches.select("fetch_id", "run_id", "run_date", F.col("body").isNull().alias("failed"),
                       F.coalesce(F.col("error").startswith("ReadTimeout"), F.lit(False)).alias("timeout"),
                       F.coalesce(F.col("http_status").between(500, 599), F.lit(False)).alias("server_error")))
    return (
        records.groupBy("run_id", "run_date")
        .agg(F.count(F.lit(1)).alias("records"),
             F.count_if("failed").alias("failed"), F.count_if("timeout").alias("timeouts"),
             F.count_if("server_error").alias("server_errors"))
        .withColumn("failure_rate", F.col("failed").cast("double") / F.col("records"))
    )


def item_type_counts(fetches: DataFrame) -> DataFrame:
    """Records per run date and raw ``type`` value (a JSON string as written, else null).

    Counts every record whose body is a JSON object with at least one key, mistyped ones included.
    """
    parsed = fetches.select("fetch_id", "run_date", parse_body("body").alias("_v"))
    typed = parsed.select("fetch_id", "run_date", is_object(F.col("_v")).alias("is_object"),
                          raw_type(F.col("_v")).alias("item_type"))
    # Counted conditionally and filtered on the count, so no test reaches the body parse twice.
    return (
        distinct_records(typed)
        .groupBy("run_date", "item_type")
        .agg(F.count_if("is_object").alias("records"))
        .where(F.col("records") > 0)
    )


def unknown_fields(fetches: DataFrame) -> DataFrame:
    """Top-level JSON keys of item bodies that the raw item schema does not know (schema drift).

    One row per key (exact case) with the records holding it and their first and last run date.
    """
    known = F.array(*[F.lit(k) for k in RAW_KEYS])
    keys = fetches.select("fetch_id", "run_date",
                          F.explode(F.array_except(top_level_keys(parse_body("body")), known)).alias("field"))
    return (
        distinct_records(keys)
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("records"), F.min(as_date("run_date")).alias("_first"),
             F.max(as_date("run_date")).alias("_last"))
        .select("field", "records", iso_date("_first").alias("first_run_date"),
                iso_date("_last").alias("last_run_date"))
    )


def is_late(min_delay_seconds: int = 3600) -> F.Column:
    """Whether a record reached the landing area more than ``min_delay_seconds`` after the fetch."""
    return F.unix_micros("landed_at") - F.unix_micros("fetched_at") > F.lit(int(min_delay_seconds) * 1_000_000).cast("bigint")


def late_fetches(fetches: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Records that reached the landing area more than ``min_delay_seconds`` after the fetch."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return (
        fetches.where(is_late(min_delay_seconds))
        .select("fetch_id", "run_id", "run_date", "fetched_at", "landed_at",
                F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"))
        .distinct()
    )


def rank_summary(rank_lists: DataFrame, n: int = 500) -> DataFrame:
    """Per listed item: how many lists held it (within the first ``n`` positions) and its best rank.

    An item counts once per list, at its first position there; null elements are skipped.
    """
    per_list = (
        top_ids(rank_lists, n).where(F.col("item_id").isNotNull())
        .groupBy("item_id", "run_id", as_date("run_date").alias("d"))
        .agg(F.min("rank").alias("rank"))
    )
    return per_list.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lists"), F.min("rank").cast("int").alias("best_rank"),
        F.min("d").alias("_first"), F.max("d").alias("_last")).select(
        "item_id", "lists", "best_rank", iso_date("_first").alias("first_run_date"),
        iso_date("_last").alias("last_run_date"))


def run_yield(rank_lists: DataFrame, fetches: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per run with a list: IDs listed within the cut, IDs fetched successfully, stories loaded.

    Shows why a day has fewer than ``n`` stories; always ``stories <= fetched_ok <= listed``.
    """
    runs = rank_lists.where(F.col("ids").isNotNull()).select("run_id", "run_date")
    listed = (top_ids(rank_lists, n).where(F.col("item_id").isNotNull())
              .groupBy("run_id").agg(F.count_distinct("item_id").alias("listed")))
    found = classify_records(fetch_items(rank_lists, fetches, n)).groupBy("run_id").agg(
        F.count_if("ok").alias("fetched_ok"), F.count_if(F.col("kind") == "story").alias("stories"))
    return (
        runs.join(listed, "run_id", "left").join(found, "run_id", "left")
        .select("run_id", "run_date", F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
                F.coalesce("fetched_ok", F.lit(0)).cast("bigint").alias("fetched_ok"),
                F.coalesce("stories", F.lit(0)).cast("bigint").alias("stories"))
    )


def run_fetch_throughput(rank_lists: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per run: how long the item fetches took and how fast they went.

    ``fetch_seconds`` spans the first to the last item answer of the run; ``items_per_second`` is
    records over that span (null for a zero span); ``start_delay_seconds`` runs from the ranked-list
    fetch to the first item answer. Records count once per fetch_id, all attempts together.
    """
    span_us = F.unix_micros(F.col("last_fetch_at")) - F.unix_micros(F.col("first_fetch_at"))
    records = distinct_records(fetches.select(
        "fetch_id", "run_id", "fetched_at",
        (F.col("body").isNotNull() & F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("ok")))
    per_run = records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("ok").alias("ok_records"),
        F.min("fetched_at").alias("first_fetch_at"), F.max("fetched_at").alias("last_fetch_at"))
    lists = rank_lists.select("run_id", "run_date", F.col("fetched_at").alias("list_fetched_at"))
    return lists.join(per_run, "run_id").select(
        "run_id", "run_date", "records", "ok_records", "first_fetch_at", "last_fetch_at",
        (span_us / 1e6).alias("fetch_seconds"),
        F.when(span_us > 0, F.col("records") / (span_us / 1e6)).alias("items_per_second"),
        ((F.unix_micros(F.col("first_fetch_at")) - F.unix_micros(F.col("list_fetched_at"))) / 1e6)
        .alias("start_delay_seconds"))


def reject_summary(fetches: DataFrame) -> DataFrame:
    """Rejected fetch records per run date and reason, to watch bad bodies over time."""
    return reject_items(fetches).groupBy("run_date", "reason").agg(F.count(F.lit(1)).alias("records"))


def run_duplicate_ids(rank_lists: DataFrame, n: int | None = None) -> DataFrame:
    """Per run, the IDs listed more than once (within its first ``n`` positions, if given), with every position.

    Each listed copy is fetched and loaded, so these IDs give a run's date repeated rows.
    """
    return (
        top_ids(rank_lists, n).where(F.col("item_id").isNotNull())
        .groupBy("run_id", "run_date", "item_id")
        .agg(F.count(F.lit(1)).alias("times"), F.sort_array(F.collect_list("rank")).alias("positions"))
        .where(F.col("times") > 1)
    )
