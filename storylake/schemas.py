"""Column lists and schemas of the raw items, story rows, the lake and manifests."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen story fields, in written order.
STORY_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("by", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("descendants", T.LongType()),
    T.StructField("kids_count", T.LongType()),
    T.StructField("kids", T.ArrayType(T.LongType())),
    T.StructField("text", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("run_ts", T.StringType()),
]
STORY_SCHEMA = T.StructType(STORY_FIELDS)
STORY_COLUMNS = [f.name for f in STORY_FIELDS]

# Columns added to the story row after the first release; optional in lake files.
LATER_FIELDS = [T.StructField("rank", T.LongType())]

PARTITION_FIELDS = [
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
]
PARTITION_COLUMNS = [f.name for f in PARTITION_FIELDS]

# Data columns of lake files (what a JSON line holds) and the full table schema with partitions.
LAKE_DATA_SCHEMA = T.StructType(STORY_FIELDS + LATER_FIELDS)
LAKE_SCHEMA = T.StructType(STORY_FIELDS + LATER_FIELDS + PARTITION_FIELDS)
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]

# Typed fields of a raw item body. Integers must be JSON integers, strings JSON strings,
# kids a JSON array of integers; any of them may be absent or null.
RAW_INTEGER_KEYS = ["id", "score", "descendants", "time"]
RAW_STRING_KEYS = ["title", "url", "by", "text", "type"]
RAW_ARRAY_KEYS = ["kids"]
RAW_KEYS = ["id", "title", "url", "by", "score", "descendants", "kids", "text", "time", "type"]
RAW_ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("by", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("descendants", T.LongType()),
    T.StructField("kids", T.ArrayType(T.LongType())),
    T.StructField("text", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("type", T.StringType()),
])

# A fetch record as it reaches the landing area.
FETCH_RECORD_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_date", T.StringType()),
    T.StructField("s3_path", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("top_score", T.LongType()),
])
