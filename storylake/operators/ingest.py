"""Ingest steps: cut the ranked lists, look up fetched items, decode, keep stories, normalise.

Every function here is a transformation of DataFrames; none triggers an action. A fetch record is
a row of the fetch log (``item_fetches``); its ``fetch_id`` identifies it and repeated deliveries of
one record are identical copies, so each record counts once.

Bodies are parsed once per record. Catalyst pushes a filter on a de-duplication key down into the
projection that parses the body and would parse it again for the filter, so rows are selected by
``kind``, which leaves the de-duplication as an aggregate value, or by tests that read one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storylake.functions.items import REJECT_REASONS, body_kind, item_fields, null_keys, parse_body
from storylake.functions.text import root_domain, strip_ws
from storylake.schemas import RAW_KEYS

DEFAULT_TOP_N = 200
# Every kind a fetch record can have: the reject reasons, then a loadable story.
KINDS = [*REJECT_REASONS, "story"]


def distinct_records(fetches: DataFrame, *columns) -> DataFrame:
    """One row per fetch record, keeping only ``columns`` (all by default).

    Copies of a record are identical, so de-duplicating whole projected rows equals keeping one
    row per ``fetch_id``. Projecting first keeps the shuffle narrow, and ``distinct`` runs as a
    hash aggregate combined map-side (a per-key ``first`` over strings would need a sort).
    """
    cols = list(columns) or fetches.columns
    if "fetch_id" not in cols:
        cols = ["fetch_id", *cols]
    return fetches.select(*cols).distinct()


def top_ids(rank_lists: DataFrame, n: int | None = DEFAULT_TOP_N) -> DataFrame:
    """Cut every ranked list to its first ``n`` positions (None: all), keeping the 1-based rank.

    Null lists (failed list fetches) and empty lists give no rows; null elements and repeated IDs
    stay where they stand. The cut comes before any fetching or filtering, so a run can later load
    fewer than ``n`` stories.
    """
    return rank_lists.select(
        "run_id", "run_date", F.posexplode(F.slice("ids", 1, n) if n else F.col("ids")).alias("pos", "item_id")
    ).select("run_id", "run_date", (F.col("pos") + 1).cast("int").alias("rank"), "item_id")


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``kind`` (see ``functions.items.body_kind``), the ten typed item fields and ``null_keys`` to fetch records.

    The body is parsed once into a VARIANT column that both the kind and the fields read. Filters on
    ``kind`` should come after an aggregate or a write (see ``unique_classified``): a filter pushed
    below this projection would parse the body once per reference instead of once per row.
    """
    parsed = records.withColumn("_v", parse_body("body"))
    v = F.col("_v")
    return parsed.select(*records.columns, body_kind("body", v).alias("kind"), *item_fields(v), null_keys(v).alias("null_keys"))


def unique_classified(fetches: DataFrame) -> DataFrame:
    """Classified records without the body, one row per ``fetch_id``.

    Records are classified before they are de-duplicated, and the kind travels through the
    de-duplicating aggregate as a small integer taken with ``max`` (copies are identical, so the max
    is the kind). Being an aggregate value rather than a grouping key, it keeps every later filter
    on ``kind`` above the aggregate, where the kind is read once instead of the body being parsed
    again for each test of the filter. The shuffle carries typed fields, not raw JSON text.
    """
    classified = classify_records(fetches).drop("body", "error", "fetched_at", "landed_at")
    keys = [c for c in classified.columns if c != "kind"]
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return (
        classified.groupBy(*keys).agg(F.max(F.array_position(kinds, F.col("kind"))).alias("_kind"))
        .select(*keys, F.element_at(kinds, F.col("_kind").cast("int")).alias("kind"))
    )


def fetch_items(rank_lists: DataFrame, fetches: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Look up each listed ID of each run in the fetch log instead of calling the live service.

    For every run, the distinct non-null IDs among its first ``n`` positions are matched with the
    run's fetch records for that ID: the record of the highest attempt, and the lowest ``fetch_id``
    within it. Failures stay as rows with a null body; IDs without any record are absent.
    ``ok`` is true for a non-null body with HTTP status 200.
    """
    listed = top_ids(rank_lists, n).where(F.col("item_id").isNotNull()).select(
        "run_id", "run_date", "item_id").dropDuplicates(["run_id", "item_id"])
    # One record per (run, item): highest attempt first, then the lowest fetch_id. Aggregating with
    # max(struct) is combined map-side, so a hot item never lands whole in one task.
    pick = F.max(F.struct(
        F.col("attempt"), (-F.col("fetch_id")).alias("neg_fetch_id"),
        "fetch_id", "http_status", "error", "body"))
    # Only records of listed items matter; the listed keys (runs x n) are small, so this semi-join
    # prunes the fetch log before any body is sorted or shuffled.
    wanted = fetches.join(listed.select("run_id", "item_id"), ["run_id", "item_id"], "left_semi")
    best = wanted.groupBy("run_id", F.col("item_id")).agg(pick.alias("r")).select(
        "run_id", "item_id", "r.fetch_id", "r.http_status", "r.error", "r.body")
    return listed.join(best, ["run_id", "item_id"], "inner").select(
        "run_id", "run_date", "item_id", "fetch_id", "http_status", "error", "body",
        (F.col("body").isNotNull() & F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("ok"),
    )


def parse_items(fetches: DataFrame) -> DataFrame:
    """Decode bodies into typed item fields, keeping only well-formed, non-empty, typed objects.

    Integers must be JSON integers, strings JSON strings and ``kids`` an array of integers; each may
    be absent or null (both give null). Strings keep their white space and case. Records that fail
    are reported by ``reject_items``.
    """
    return (
        unique_classified(fetches)
        .where(F.col("kind").isin("story", "not_story"))
        .select("fetch_id", "run_id", "run_date", *RAW_KEYS)
    )


def story_items(fetches: DataFrame) -> DataFrame:
    """The ``parse_items`` rows whose type is exactly ``story``, selected by kind (one parse per body),
    with the keys that were explicitly null."""
    return (
        unique_classified(fetches)
        .where(F.col("kind") == "story")
        .select("fetch_id", "run_id", "run_date", *RAW_KEYS, "null_keys")
    )


def filter_stories(items: DataFrame) -> DataFrame:
    """Keep parsed items whose type is exactly ``story`` (case and white space matter)."""
    return items.where(F.col("type") == F.lit("story"))


def given(key: str, default) -> F.Column:
    """A field of a parsed item, with ``default`` if its key is absent. An explicit null stays null."""
    absent = F.col(key).isNull() & ~F.array_contains("null_keys", F.lit(key))
    return F.when(absent, F.lit(default)).otherwise(F.col(key)).alias(key)


def story_rows(items: DataFrame, run_ts, *kept: str) -> DataFrame:
    """Turn filtered story items into story rows (see ``normalize_stories``); ``run_ts`` is a string
    or a Column. Columns named by ``kept`` stay as they are."""
    ts = F.lit(run_ts) if isinstance(run_ts, str) else run_ts
    kids = F.coalesce(F.col("kids"), F.array().cast("array<bigint>"))
    return items.select(
        "fetch_id",
        "id",
        F.coalesce(strip_ws("title"), F.lit("")).alias("title"),
        given("url", ""),
        root_domain("url").alias("domain"),
        given("by", ""),
        given("score", 0),
        given("descendants", 0),
        F.size(kids).cast("bigint").alias("kids_count"),
        kids.alias("kids"),
        F.coalesce(strip_ws("text"), F.lit("")).alias("text"),
        "time",
        F.lit("story").alias("type"),
        "run_date",
        ts.cast("string").alias("run_ts"),
        *kept,
    )


def deleted_items(fetches: DataFrame) -> DataFrame:
    """IDs of items of which any fetched body is an object with ``deleted`` set to true, whatever else it holds."""
    # Letters of a key can also be written as escapes. All other bodies needn't be parsed.
    possible = F.col("body").contains("deleted") | F.col("body").contains("\\u")
    flag = F.try_variant_get(parse_body("body"), "$.deleted", "variant")
    marked = fetches.where(possible).select("item_id", flag.alias("flag")).where(
        (F.schema_of_variant("flag") == "BOOLEAN") & F.try_variant_get("flag", "$", "boolean"))
    return marked.select(F.col("item_id").alias("id")).distinct()


def normalize_stories(fetches: DataFrame, run_ts: str) -> DataFrame:
    """Turn raw fetch records into the fourteen-column story row, keeping ``fetch_id`` as lineage.

    Title and text lose leading and trailing white space and are '' when missing. An absent ``url`` or
    ``by`` becomes '' and an absent ``score`` or ``descendants`` 0, while an explicit null stays null.
    ``kids`` keeps its order ([] when missing) and ``kids_count`` is its length; ``domain`` is the root domain of the URL; ``run_ts`` stamps every row of the run.
    """
    return story_rows(story_items(fetches), run_ts)


def reject_items(fetches: DataFrame) -> DataFrame:
    """Every fetch record that cannot become a story, with the first reason that applies.

    Reasons, in order: ``fetch_error``, ``empty``, ``not_json``, ``bad_type``, ``not_story``. Each
    distinct ``fetch_id`` is either here or among the ``filter_stories`` rows, never both.
    """
    return (
        unique_classified(fetches)
        .where(F.col("kind") != "story")
        .select("fetch_id", "run_id", "run_date", "item_id", F.col("kind").alias("reason"))
    )


def url_domains(stories_or_items: DataFrame) -> DataFrame:
    """One row per distinct non-null URL with its root domain."""
    urls = stories_or_items.groupBy("url").agg(F.count(F.lit(1)).alias("_rows"))
    # One predicate over the URL and the row count: a test on the URL alone would be pushed below
    # the grouping, into the projection that parses item bodies.
    has_url = F.when(F.col("url").isNull(), F.lit(0)).otherwise(F.col("_rows")) > 0
    return urls.where(has_url).select("url", root_domain("url").alias("domain"))
