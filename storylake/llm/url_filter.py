"""Judging URLs by a list of sites and site sections, of which the longest that fits decides.

An entry (host, path, verdict) fits a URL on its host or a subdomain whose path starts with the entry's. The
canonical form of an entry, host and path in one string, is what a URL is looked up by: every parent domain
with every beginning of the path that has a listed length.

Most look-ups find nothing. A blocked Bloom filter of the listed forms, of fixed size and broadcast, answers them
without a shuffle. What it lets pass is joined with the list itself, which removes false positives, so a long
list costs more joined rows, never a wrong verdict.

URLs that are null or have no ``://`` have neither host nor path. What no entry fits is allowed. Of repeated entries,
a block counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storylake.session import read_table

BLOCKS = 1 << 16  # of 512 bits: 4 MB
WORDS = 8
SPARK_HASH_SEED = 42
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SECTIONS = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host_path(url: Column) -> tuple[Column, Column]:
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """Blocks of eight words; an entry sets one bit in every word of its block."""
    hashed = F.xxhash64("entry")
    bits = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftright(xxhash64(entry), {6 * i}) & 63 AS int))")).alias(f"w{i}") for i in range(WORDS)]
    filled = entries.groupBy(F.pmod(F.shiftrightunsigned(hashed, 48), F.lit(BLOCKS)).alias("block")).agg(*bits).toArrow()
    table = np.zeros((BLOCKS, WORDS), np.int64)
    table[filled.column("block").to_numpy()] = np.stack([filled.column(f"w{i}").to_numpy() for i in range(WORDS)], axis=1)
    return table.view(np.uint64)


def possible_entries(table: np.ndarray, lengths: list[int], host: Column | str, path: Column | str, spark: SparkSession) -> Column:
    """Look-up forms of a URL that may be listed."""
    shared = spark.sparkContext.broadcast(table)
    places = np.arange(WORDS, dtype=np.uint64) * np.uint64(6)

    @F.arrow_udf("array<string>")
    def possible(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            forms, urls = [], []
            for row, (name, section) in enumerate(zip(hosts.to_pylist(), paths.to_pylist())):
                beginnings = [section[:size] for size in lengths if size <= len(section)]
                labels = name.split(".")
                for parent in range(len(labels)):
                    domain = ".".join(labels[parent:])
                    forms += [domain + beginning for beginning in beginnings]
                urls += [row] * (len(forms) - len(urls))
            hashes = np.array([xxhash.xxh64_intdigest(form.encode(), SPARK_HASH_SEED) for form in forms], np.uint64)
            bits = np.uint64(1) << (hashes[:, None] >> places & np.uint64(63))
            passed = (shared.value[(hashes >> np.uint64(48)) % np.uint64(BLOCKS)] & bits == bits).all(axis=1)
            found: list[list[str]] = [[] for _ in range(len(hosts))]
            for i in np.flatnonzero(passed).tolist():
                found[urls[i]].append(forms[i])
            yield pa.array(found, pa.list_(pa.string()))

    return possible(host, path)


def judge_urls(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """``pages`` (url, ...) with host, path, rule and verdict, by ``entries`` (host, path, verdict).

    ``rule`` is the entry that decides, or null. Columns of the four names are replaced.
    """
    listed = entries.groupBy(F.concat("host", "path").alias("entry")).agg(
        F.max("verdict").alias("verdict"), F.max(F.length("path")).alias("path_length")).where("entry IS NOT NULL")
    lengths = [row.path_length for row in listed.select("path_length").distinct().collect()]  # as many as a URL is long
    host, path = url_host_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    sections = pages.select("host", "path").distinct()
    possible = possible_entries(bloom_filter(listed), lengths, "host", "path", pages.sparkSession)
    decided = (sections.select("host", "path", F.explode(possible).alias("entry")).join(listed, "entry")
               .groupBy("host", "path").agg(F.max(F.struct(F.length("entry"), "entry", "verdict")).alias("longest")))
    return pages.join(decided, ["host", "path"], "left").withColumns({
        "rule": F.col("longest.entry"), "verdict": F.coalesce("longest.verdict", F.lit("allow"))}).drop("longest")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    entries = spark.createDataFrame(SECTIONS, "host string, path string, verdict string")
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), entries)
    return judged.select("page_id", "host", "path", "rule", "verdict")
