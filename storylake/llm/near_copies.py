"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits, directly or in steps.

A fingerprint bit is 1 if it is set in over half of the hashes of a text's shingles. To find close
fingerprints without comparing all of them, each is mapped to the number of its set bits in 32 segments
of two bits. One differing bit changes one of these counts by one, so the Manhattan distance of two count
vectors is a lower bound of the number of differing bits. The segments form ``max_bits + AGREEING`` blocks: two
vectors within the distance agree on at least ``AGREEING`` whole blocks. The grid has one cell for every
choice of so many blocks and every value of their counts; fingerprints that share a cell are held against
each other, first by Manhattan distance, then exactly.

Counts are written as sorted bits (0, 1, 2 as 00, 01, 11), which makes the Manhattan distance of two vectors the number
of bits in which they differ.

Equal fingerprints are one node of the graph. A cell passes on one link for each node it connects, never all
pairs. A cell with more than ``CELL_ROWS`` fingerprints is split into parts that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from storylake.llm.components import connected_components
from storylake.llm.rows import keep_once, row_key, text_sha256
from storylake.llm.words import texts_of
from storylake.session import read_table, shared_root

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
AGREEING = 4
SEGMENTS = 32
CELL_ROWS = 4_096
COUNTED_SHINGLES = 1 << 16  # whose bits are unpacked at a time
LOW_BITS = 0x5555555555555555


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: A-Z lower-cased, words between ASCII white space, shingles as often as they stand."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0)
    digest = xxhash.xxh64_intdigest
    ends, counts = ends[-(last + 1):], np.zeros(64, np.int64)
    for first in range(0, last + 1, COUNTED_SHINGLES):
        part = slice(first, min(first + COUNTED_SHINGLES, last + 1))
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last + 1, bitorder="little").view("<u8")[0])


def simhash_column(text: Column | str, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.array([simhash(text, shingle_words) for text in texts_of(texts)], np.uint64)
            yield pa.array(values.view(np.int64))

    return fingerprints(text)


def sorted_segments(bits: Column) -> Column:
    """The set bits of every two-bit segment moved to its low end: the segment's count, written in ones."""
    above = F.shiftrightunsigned(bits, 1)
    either, both = bits.bitwiseOR(above).bitwiseAND(LOW_BITS), bits.bitwiseAND(above).bitwiseAND(LOW_BITS)
    return either.bitwiseOR(F.shiftleft(both, 1))


def cells_of(counts: Column, max_bits: int) -> Column:
    """The grid cells of a count vector."""
    edges = np.linspace(0, SEGMENTS, max_bits + AGREEING + 1).round().astype(int) * 2
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, AGREEING)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*(F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)))


def stars(cell: np.ndarray, bits: np.ndarray, counts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect rows (sorted by cell) that share a cell and are close: (row, its centre) for all but the centres."""
    centre = np.arange(len(cell))
    step, rows = 1, np.flatnonzero(cell[1:] == cell[:-1])
    while len(rows):
        apart = rows[centre[rows] != centre[rows + step]]
        near = apart[np.bitwise_count(counts[apart] ^ counts[apart + step]) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        for a, b in zip(near.tolist(), (near + step).tolist()):
            while centre[a] != a:
                a = centre[a]
            while centre[b] != b:
                b = centre[b]
            centre[max(a, b)] = min(a, b)
        if len(near):
            while (centre[centre] != centre).any():
                centre = centre[centre]
        step += 1
        rows = rows[rows + step < len(cell)]
        rows = rows[cell[rows + step] == cell[rows]]
    moved = np.flatnonzero(centre != np.arange(len(cell)))
    return moved, centre[moved]


def link_cells(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (cell, bits, counts) sorted by cell to links between fingerprints."""
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            whole = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            yield linked(held[:, :whole])
            held = held[:, whole:]
        yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        cell, bits, counts = rows
        node, other = stars(cell, bits.view(np.uint64), counts.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(bits[node]), pa.array(bits[other])], ["node", "other"])

    return links


def close_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, other) that connect all distinct ``bits`` at most ``max_bits`` apart, directly or in steps."""
    counts = fingerprints.select("bits").distinct().withColumn("counts", sorted_segments(F.col("bits")))
    cells = (counts.withColumn("cell", F.explode(cells_of(F.col("counts"), max_bits)))
             .withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy("cell"))).where("rows > 1"))
    parts = F.ceil(F.col("rows") / CELL_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("bits"), parts)
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda part: F.xxhash64(
        "cell", F.least(part, mine), F.greatest(part, mine)))
    compared = cells.select(F.explode(pairs).alias("cell"), "bits", "counts")
    return (compared.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link_cells(max_bits), "node long, other long"))


def near_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row of ``documents`` with the group of near copies it belongs to.

    Adds ``bits``, its fingerprint as a signed integer, ``component``, the fingerprint that names its group, and
    ``component_id``, the least doc_id of its group; takes the text away. Groups share a ``component_id`` where ids are
    null or repeated. Null and empty texts have the fingerprint zero. Null ids count only where a group has no other.
    Columns of the three names are replaced.
    """
    shared_root(documents.sparkSession)
    prints = documents.drop("component", "component_id").withColumn("bits", simhash_column("text", shingle_words)).drop("text").checkpoint()
    groups = connected_components(close_fingerprints(prints, max_bits))
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("least_id")).join(
        groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    least = nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    # Stored, so that the join's skewed partitions can be split where many documents share a fingerprint.
    return prints.join(nodes.join(least, "component").select("bits", "component", "component_id").checkpoint(), "bits")


def drop_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with the row of the least doc_id of every group of near copies, all columns unchanged."""
    rows = documents.select("doc_id", "text", row_key("doc_id", text_sha256()).alias("row_key"))
    groups = near_groups(rows, shingle_words, max_bits)
    first = groups.groupBy("component").agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key"))
    return keep_once(documents, first)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    groups = near_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
