"""Ingest and fetch-log jobs over ``rank_lists`` and ``item_fetches``, with check SQL for each."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storylake.functions.text import WHITESPACE
from storylake.operators import fetch_audit, ingest
from storylake.session import read_fetches, read_table, work_dir

# Audit stamp used when a job normalises records outside a scheduled run.
DEFAULT_RUN_TS = "2024-03-01T06:00:00+00:00"


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rank_lists")


def _fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_fetches(spark, tables_dir)


# --- Check SQL building blocks (DuckDB) -------------------------------------------------------

_WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

# One row per fetch_id with its kind, following the same rules as functions.items.body_kind.
CLASSIFIED_RECORDS_SQL = """
records AS (SELECT DISTINCT ON (fetch_id) * FROM item_fetches),
classified AS (
    SELECT records.*,
        CASE
            WHEN body IS NULL THEN 'fetch_error'
            WHEN json_valid(body) AND (json_type(body) = 'NULL'
                 OR (json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0)) THEN 'empty'
            WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
            WHEN NOT (
                COALESCE(json_type(body, '$.id') IN ('BIGINT', 'UBIGINT', 'NULL'), TRUE)
                AND COALESCE(json_type(body, '$.score') IN ('BIGINT', 'UBIGINT', 'NULL'), TRUE)
                AND COALESCE(json_type(body, '$.descendants') IN ('BIGINT', 'UBIGINT', 'NULL'), TRUE)
                AND COALESCE(json_type(body, '$.time') IN ('BIGINT', 'UBIGINT', 'NULL'), TRUE)
                AND COALESCE(json_type(body, '$.title') IN ('VARCHAR', 'NULL'), TRUE)
                AND COALESCE(json_type(body, '$.url') IN ('VARCHAR', 'NULL'), TRUE)
                AND COALESCE(json_type(body, '$.by') IN ('VARCHAR', 'NULL'), TRUE)
                AND COALESCE(json_type(body, '$.text') IN ('VARCHAR', 'NULL'), TRUE)
                AND COALESCE(json_type(body, '$.type') IN ('VARCHAR', 'NULL'), TRUE)
                AND COALESCE(json_type(body, '$.kids') IN ('ARRAY', 'NULL'), TRUE)
                AND COALESCE(list_bool_and(list_transform(json_type(body, '$.kids[*]'), lambda t: t IN ('BIGINT', 'UBIGINT'))), TRUE)
            ) THEN 'bad_type'
            WHEN json_type(body, '$.type') = 'VARCHAR' AND json_extract_string(body, '$.type') = 'story' THEN 'story'
            ELSE 'not_story'
        END AS kind
    FROM records
)"""

_ITEM_COLUMNS_SQL = """
    CAST(json_extract(body, '$.id') AS BIGINT) AS id,
    json_extract_string(body, '$.title') AS title,
    json_extract_string(body, '$.url') AS url,
    json_extract_string(body, '$.by') AS "by",
    CAST(json_extract(body, '$.score') AS BIGINT) AS score,
    CAST(json_extract(body, '$.descendants') AS BIGINT) AS descendants,
    CAST(json_extract(body, '$.kids') AS BIGINT[]) AS kids,
    json_extract_string(body, '$.text') AS text,
    CAST(json_extract(body, '$.time') AS BIGINT) AS time,
    json_extract_string(body, '$.type') AS type"""

_ROOT_DOMAIN_SQL = """CASE WHEN contains(regexp_extract(COALESCE({u}, ''), '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1), '.')
         THEN array_to_string(string_split(regexp_extract(COALESCE({u}, ''), '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1), '.')[-2:], '.')
         ELSE '' END"""


# --- Jobs -----------------------------------------------------------------------------------------

def top_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every ranked list to its first ``n`` positions, keeping the 1-based rank."""
    return ingest.top_ids(_lists(spark, tables_dir))


TOP_IDS_SQL = """
SELECT run_id, run_date, CAST(rank AS INTEGER) AS rank, item_id FROM (
    SELECT run_id, run_date, generate_subscripts(ids[1:200], 1) AS rank, unnest(ids[1:200]) AS item_id
    FROM rank_lists WHERE ids IS NOT NULL
)
"""


def fetch_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each listed ID of each run in the fetch log instead of calling the live service."""
    return ingest.fetch_items(_lists(spark, tables_dir), _fetches(spark, tables_dir))


FETCH_ITEMS_SQL = """
WITH listed AS (
    SELECT DISTINCT run_id, run_date, item_id FROM (
        SELECT run_id, run_date, unnest(ids[1:200]) AS item_id FROM rank_lists WHERE ids IS NOT NULL
    ) WHERE item_id IS NOT NULL
), best AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, item_id ORDER BY attempt DESC, fetch_id ASC) AS rn
        FROM item_fetches
    ) WHERE rn = 1
)
SELECT l.run_id, l.run_date, l.item_id, b.fetch_id, b.http_status, b.error, b.body,
       (b.body IS NOT NULL AND COALESCE(b.http_status = 200, FALSE)) AS ok
FROM listed l JOIN best b ON l.run_id = b.run_id AND l.item_id = b.item_id
"""


def parse_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode bodies into typed item fields, keeping only well-formed, non-empty, typed objects."""
    return ingest.parse_items(_fetches(spark, tables_dir))


PARSE_ITEMS_SQL = f"""
WITH {CLASSIFIED_RECORDS_SQL}
SELECT fetch_id, run_id, run_date, {_ITEM_COLUMNS_SQL}
FROM classified WHERE kind IN ('story', 'not_story')
"""


def filter_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``parse_items`` rows whose type is exactly ``story``, selected by kind (one parse per body)."""
    return ingest.story_items(_fetches(spark, tables_dir)).drop("null_keys")


FILTER_STORIES_SQL = f"""
WITH {CLASSIFIED_RECORDS_SQL}
SELECT fetch_id, run_id, run_date, {_ITEM_COLUMNS_SQL}
FROM classified WHERE kind = 'story'
"""


def normalize_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn raw fetch records into the fourteen-column story row, keeping ``fetch_id`` as lineage."""
    return ingest.normalize_stories(_fetches(spark, tables_dir), DEFAULT_RUN_TS)


NORMALIZE_STORIES_SQL = f"""
WITH {CLASSIFIED_RECORDS_SQL},
items AS (SELECT fetch_id, run_id, run_date, body, {_ITEM_COLUMNS_SQL} FROM classified WHERE kind = 'story')
SELECT fetch_id, id,
       COALESCE(trim(title, {_WS_SQL}), '') AS title,
       CASE WHEN json_type(body, '$.url') = 'NULL' THEN NULL ELSE COALESCE(url, '') END AS url,
       {_ROOT_DOMAIN_SQL.format(u="url")} AS domain,
       CASE WHEN json_type(body, '$.by') = 'NULL' THEN NULL ELSE COALESCE("by", '') END AS "by",
       CASE WHEN json_type(body, '$.score') = 'NULL' THEN NULL ELSE COALESCE(score, 0) END AS score,
       CASE WHEN json_type(body, '$.descendants') = 'NULL' THEN NULL ELSE COALESCE(descendants, 0) END AS descendants,
       CAST(len(COALESCE(kids, [])) AS BIGINT) AS kids_count,
       COALESCE(kids, CAST([] AS BIGINT[])) AS kids,
       COALESCE(trim(text, {_WS_SQL}), '') AS text,
       time, 'story' AS type, run_date, '{DEFAULT_RUN_TS}' AS run_ts
FROM items
"""


def root_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct non-null URL with its root domain."""
    return ingest.url_domains(ingest.story_items(_fetches(spark, tables_dir)))


ROOT_DOMAIN_SQL = f"""
WITH {CLASSIFIED_RECORDS_SQL}
SELECT url, {_ROOT_DOMAIN_SQL.format(u="url")} AS domain FROM (
    SELECT DISTINCT json_extract_string(body, '$.url') AS url FROM classified WHERE kind = 'story'
) WHERE url IS NOT NULL
"""


def reject_items(spark: SparkSession, tables_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Write every fetch record that cannot become a story, with the first reason that applies, under
    ``quarantine_root`` (by default a fresh folder), and return what was written."""
    folder = f"{quarantine_root or work_dir(spark, 'quarantine')}/{uuid.uuid4().hex}"
    rejects = ingest.reject_items(_fetches(spark, tables_dir))
    rejects.write.parquet(folder)
    return spark.read.schema(rejects.schema).parquet(folder)


REJECT_ITEMS_SQL = f"""
WITH {CLASSIFIED_RECORDS_SQL}
SELECT fetch_id, run_id, run_date, item_id, kind AS reason FROM classified WHERE kind <> 'story'
"""


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: distinct fetch records, failures (null body), timeouts, server errors, failure rate."""
    return fetch_audit.fetch_failures(_fetches(spark, tables_dir))


FETCH_FAILURES_SQL = """
WITH records AS (SELECT DISTINCT ON (fetch_id) * FROM item_fetches)
SELECT run_id, MAX(run_date) AS run_date, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(SUM(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       CAST(SUM(CASE WHEN error LIKE 'ReadTimeout%' THEN 1 ELSE 0 END) AS BIGINT) AS timeouts,
       CAST(SUM(CASE WHEN http_status BETWEEN 500 AND 599 THEN 1 ELSE 0 END) AS BIGINT) AS server_errors,
       CAST(SUM(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS failure_rate
FROM records GROUP BY run_id
"""


def item_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per run date and raw ``type`` value (a JSON string as written, else null)."""
    return fetch_audit.item_type_counts(_fetches(spark, tables_dir))


ITEM_TYPE_COUNTS_SQL = """
WITH records AS (SELECT DISTINCT ON (fetch_id) * FROM item_fetches)
SELECT run_date,
       CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN json_extract_string(body, '$.type') END AS item_type,
       CAST(COUNT(*) AS BIGINT) AS records
FROM records
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0
GROUP BY 1, 2
"""


def unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON keys of item bodies that the raw item schema does not know (schema drift)."""
    return fetch_audit.unknown_fields(_fetches(spark, tables_dir))


UNKNOWN_FIELDS_SQL = """
WITH records AS (SELECT DISTINCT ON (fetch_id) * FROM item_fetches),
keys AS (
    SELECT run_date, unnest(json_keys(body)) AS field FROM records
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT field, CAST(COUNT(*) AS BIGINT) AS records, MIN(run_date) AS first_run_date, MAX(run_date) AS last_run_date
FROM keys
WHERE field NOT IN ('id', 'title', 'url', 'by', 'score', 'descendants', 'kids', 'text', 'time', 'type')
GROUP BY field
"""


def late_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that reached the landing area more than ``min_delay_seconds`` after the fetch."""
    return fetch_audit.late_fetches(_fetches(spark, tables_dir))


LATE_FETCHES_SQL = """
WITH records AS (SELECT DISTINCT ON (fetch_id) * FROM item_fetches)
SELECT fetch_id, run_id, run_date, fetched_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM records
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > CAST(3600 AS BIGINT) * 1000000
"""


def rank_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed item: how many lists held it (within the first ``n`` positions) and its best rank."""
    return fetch_audit.rank_summary(_lists(spark, tables_dir))


RANK_SUMMARY_SQL = """
WITH pos AS (
    SELECT run_id, run_date, generate_subscripts(ids[1:500], 1) AS rank, unnest(ids[1:500]) AS item_id
    FROM rank_lists WHERE ids IS NOT NULL
), per_list AS (
    SELECT item_id, run_id, MIN(rank) AS rank, MAX(run_date) AS run_date
    FROM pos WHERE item_id IS NOT NULL GROUP BY item_id, run_id
)
SELECT item_id, CAST(COUNT(*) AS BIGINT) AS lists, CAST(MIN(rank) AS INTEGER) AS best_rank,
       MIN(run_date) AS first_run_date, MAX(run_date) AS last_run_date
FROM per_list GROUP BY item_id
"""


def run_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run with a list: IDs listed within the cut, IDs fetched successfully, stories loaded."""
    return fetch_audit.run_yield(_lists(spark, tables_dir), _fetches(spark, tables_dir))


RUN_YIELD_SQL = f"""
WITH {CLASSIFIED_RECORDS_SQL},
listed AS (
    SELECT DISTINCT run_id, item_id FROM (
        SELECT run_id, unnest(ids[1:200]) AS item_id FROM rank_lists WHERE ids IS NOT NULL
    ) WHERE item_id IS NOT NULL
), best AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, item_id ORDER BY attempt DESC, fetch_id ASC) AS rn
        FROM classified
    ) WHERE rn = 1
), found AS (
    SELECT l.run_id,
           SUM(CASE WHEN b.body IS NOT NULL AND b.http_status = 200 THEN 1 ELSE 0 END) AS fetched_ok,
           SUM(CASE WHEN b.kind = 'story' THEN 1 ELSE 0 END) AS stories
    FROM listed l JOIN best b ON l.run_id = b.run_id AND l.item_id = b.item_id GROUP BY l.run_id
), counts AS (SELECT run_id, COUNT(*) AS listed FROM listed GROUP BY run_id)
SELECT r.run_id, r.run_date, CAST(COALESCE(c.listed, 0) AS BIGINT) AS listed,
       CAST(COALESCE(f.fetched_ok, 0) AS BIGINT) AS fetched_ok, CAST(COALESCE(f.stories, 0) AS BIGINT) AS stories
FROM rank_lists r LEFT JOIN counts c USING (run_id) LEFT JOIN found f USING (run_id)
WHERE r.ids IS NOT NULL
"""


def run_fetch_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: how long the item fetches took and how fast they went."""
    return fetch_audit.run_fetch_throughput(_lists(spark, tables_dir), _fetches(spark, tables_dir))


RUN_FETCH_THROUGHPUT_SQL = """
WITH records AS (SELECT DISTINCT ON (fetch_id) * FROM item_fetches),
per_run AS (
    SELECT run_id, COUNT(*) AS records,
           SUM(CASE WHEN body IS NOT NULL AND http_status = 200 THEN 1 ELSE 0 END) AS ok_records,
           MIN(fetched_at) AS first_fetch_at, MAX(fetched_at) AS last_fetch_at
    FROM records GROUP BY run_id
)
SELECT l.run_id, l.run_date, CAST(p.records AS BIGINT) AS records, CAST(p.ok_records AS BIGINT) AS ok_records,
       p.first_fetch_at, p.last_fetch_at,
       (epoch_us(p.last_fetch_at) - epoch_us(p.first_fetch_at)) / 1e6 AS fetch_seconds,
       CASE WHEN epoch_us(p.last_fetch_at) > epoch_us(p.first_fetch_at)
            THEN p.records / ((epoch_us(p.last_fetch_at) - epoch_us(p.first_fetch_at)) / 1e6) END AS items_per_second,
       (epoch_us(p.first_fetch_at) - epoch_us(l.fetched_at)) / 1e6 AS start_delay_seconds
FROM rank_lists l JOIN per_run p USING (run_id)
"""


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected fetch records per run date and reason, to watch bad bodies over time."""
    return fetch_audit.reject_summary(_fetches(spark, tables_dir))


REJECT_SUMMARY_SQL = f"""
WITH {CLASSIFIED_RECORDS_SQL}
SELECT run_date, kind AS reason, CAST(COUNT(*) AS BIGINT) AS records FROM classified WHERE kind <> 'story'
GROUP BY run_date, kind
"""


def run_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the IDs listed more than once within its first ``n`` positions, with every position."""
    return fetch_audit.run_duplicate_ids(_lists(spark, tables_dir))


RUN_DUPLICATE_IDS_SQL = """
WITH pos AS (
    SELECT run_id, run_date, generate_subscripts(ids[1:500], 1) AS rank, unnest(ids[1:500]) AS item_id
    FROM rank_lists WHERE ids IS NOT NULL
)
SELECT run_id, run_date, item_id, CAST(COUNT(*) AS BIGINT) AS times, list_sort(list(CAST(rank AS INTEGER))) AS positions
FROM pos WHERE item_id IS NOT NULL
GROUP BY run_id, run_date, item_id HAVING COUNT(*) > 1
"""
