"""A reproducible shuffle of all rows into shards, where a row's shard and slot can be computed.

Every row gets a global number: rows are dealt into ``RANGES`` by a hash, numbered within each, and each range starts where
the one before ends. A Feistel network permutes the numbers; where its power-of-four domain is larger
than the number of rows, it is applied again until it lands inside. The shuffled position then gives the shard
(position modulo shards) and the slot (position divided by shards), so shards differ by one row at most and their
slots have no gaps. Numbers depend on the rows alone, not on files or partitions.

A null text has no bytes. Rows that are repeated as a whole get places of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from storylake.llm.rows import text_bytes
from storylake.llm.words import mixed
from storylake.session import read_table, shared_root

RANGES = 4_096
FEISTEL_STEPS = 6
SHARDS = 24
SEED = 2_024


def shuffled(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Positions of row numbers after the shuffle: a permutation of 0 to ``total`` - 1."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    result = numbers.astype(np.uint64)
    outside = np.arange(len(result))
    while len(outside):
        left, right = result[outside] >> half, result[outside] & mask
        for step in range(FEISTEL_STEPS):
            key = np.uint64((seed * FEISTEL_STEPS + step) << 32)
            left, right = right, left ^ (mixed(right + key + np.uint64(1)) & mask)
        result[outside] = left << half | right
        outside = outside[result[outside] >= total]
    return result.astype(np.int64)


def shuffled_position(first: list[int], total: int, seed: int, number_range: Column | str, number: Column | str) -> Column:
    """Shuffled position of the row with this number in its range; ``first`` has each range's first number."""
    starts = np.array(first, np.int64)

    @F.arrow_udf("long")
    def position(ranges: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array(shuffled(starts[ranges.to_numpy()] + numbers.to_numpy(), total, seed))

    return position(number_range, number)


def shard_rows(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot`` to narrow ``rows``; columns of these names are replaced."""
    shared_root(rows.sparkSession)
    columns = [column for column in rows.columns if column not in ("shard", "slot")]
    dealt = rows.select(F.struct(*columns).alias("row"), F.pmod(F.xxhash64(*columns), F.lit(RANGES)).cast("int").alias("range")).checkpoint()
    counts = dict(dealt.groupBy("range").count().collect())  # one number for each range
    first = np.cumsum([0] + [counts.get(r, 0) for r in range(RANGES)]).tolist()
    number = F.row_number().over(Window.partitionBy("range").orderBy("row")) - 1
    position = shuffled_position(first[:-1], first[-1], seed, "range", "number")
    return dealt.withColumn("number", number.cast("long")).withColumn("position", position).select(
        "row.*", (F.col("position") % shards).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and the checksum of its text."""
    content = text_bytes()
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    return shard_rows(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
