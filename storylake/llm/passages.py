"""Removing passages that stand more than once anywhere in a collection of documents.

A window is a run of ``window_words`` consecutive words of one document. Every word in a window whose words
also stand elsewhere, in another document or in the same one, is removed.

Hashing every window of every text would cost several times the text itself. Instead, anchors, which are shorter runs,
are hashed only where their position modulo ``PERIOD`` lies in ``COVER``, a difference cover: for any two
positions there is a shift below ``PERIOD`` that brings both into the cover. Two equal windows therefore
share an anchor at the same distance from their starts. Only windows that hold a repeated anchor are
then hashed in full and counted, which extends the anchors to the exact extent of each match.

Documents are kept in compressed blocks of about ``BLOCK_BYTES`` of text. For either count a block
asks once about each hash it holds, and gets one bit back. So a passage that fills a third of all
documents is one entry for each block, and no task sees more than its share of the hashes. The number of
shares follows ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from storylake.llm.words import WordHashes, mixed, texts_of
from storylake.session import read_table, shared_root

WINDOW_WORDS = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
BLOCK_BYTES = 4 << 20
BASE = 0x5851F42D4C957F2D
REQUESTS = "share int, block long, hashes binary, twice binary"


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a text to compressed blocks of whole rows."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES - size, "right")))
            waiting.append(batch.slice(start, end - start))
            size += int(sizes[end - 1] - done)
            start = end
            if size >= BLOCK_BYTES or start < len(batch):
                yield packed(waiting)
                waiting, size = [], 0
    if waiting:
        yield packed(waiting)


def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_batches(batches).combine_chunks()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["rows"])


def unpacked(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


class Block:
    """The words of a block's documents in one line, and hashes of runs that lie within one document."""

    def __init__(self, rows: bytes, known: WordHashes):
        self.table = unpacked(rows)
        self.words = [text.split() for text in texts_of(self.table.column("text").combine_chunks())]
        self.ends = np.cumsum([len(words) for words in self.words], dtype=np.int64)
        hashes = np.concatenate([np.zeros(0, np.uint64), *(known.of(words) for words in self.words)])
        powers = np.full(len(hashes) + 1, BASE, np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:-1], dtype=np.uint64)])
        self.left = np.repeat(self.ends, np.diff(self.ends, prepend=0)) - np.arange(len(hashes))

    def runs(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the runs of ``size`` words at ``starts``, the same wherever a run stands."""
        shifted = (self.sums[starts + size] - self.sums[starts]) * self.powers[len(self.powers) - 1 - starts]
        return mixed(shifted * np.uint64(pow(pow(BASE, -1, 1 << 64), len(self.powers) - 1, 1 << 64)))

    def anchors(self, window_words: int) -> tuple[np.ndarray, np.ndarray]:
        size = window_words - PERIOD + 1
        covered = np.zeros(PERIOD, bool)
        covered[list(COVER)] = True
        starts = np.flatnonzero((self.left >= size) & np.resize(covered, len(self.left)))
        return starts, self.runs(starts, size)

    def windows(self, window_words: int, anchor_answer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that hold a repeated anchor."""
        starts, hashes = self.anchors(window_words)
        before = np.zeros(len(self.left) + PERIOD + 1, np.int64)
        before[starts[repeated(hashes, anchor_answer)] + 1] = 1
        before = np.cumsum(before)
        starts = np.flatnonzero((self.left >= window_words) & (before[PERIOD:-1] > before[:-PERIOD - 1]))
        return starts, self.runs(starts, window_words)


def repeated(hashes: np.ndarray, answer: np.ndarray) -> np.ndarray:
    """Whether each hash was found repeated; ``answer`` has one flag for each distinct hash in ascending order."""
    return answer[np.unique(hashes, return_inverse=True)[1]] if len(hashes) else np.zeros(0, bool)


def requests(block: int, hashes: np.ndarray, shares: int) -> pa.RecordBatch:
    """A block's distinct hashes, dealt out by value, and whether it holds each of them twice itself."""
    distinct, counts = np.unique(hashes, return_counts=True)
    limits = np.array([-(-(share << 64) // shares) for share in range(1, shares)], np.uint64)
    edges = [0, *np.searchsorted(distinct, limits).tolist(), len(distinct)]
    asked = [share for share in range(shares) if edges[share] < edges[share + 1]]
    return pa.RecordBatch.from_arrays(
        [pa.array(asked, pa.int32()), pa.array([block] * len(asked), pa.int64()),
         pa.array([distinct[edges[s]:edges[s + 1]].tobytes() for s in asked], pa.binary()),
         pa.array([np.packbits(counts[edges[s]:edges[s + 1]] > 1).tobytes() for s in asked], pa.binary())],
        ["share", "block", "hashes", "twice"])


def answers(share: pa.Table) -> pa.Table:
    """For every request of one share, which of its hashes stand more than once in all requests together."""
    asked = [np.frombuffer(hashes, np.uint64) for hashes in share.column("hashes").to_pylist()]
    twice = [np.unpackbits(np.frombuffer(bits, np.uint8), count=len(hashes)).astype(bool)
             for hashes, bits in zip(asked, share.column("twice").to_pylist())]
    _, place, counts = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
    often = counts > 1
    often[place[np.concatenate(twice)]] = True
    found = np.split(often[place], np.cumsum([len(hashes) for hashes in asked])[:-1])
    return pa.table({"share": share.column("share"), "block": share.column("block"),
                     "size": pa.array([len(flags) for flags in found], pa.int32()),
                     "bits": pa.array([np.packbits(flags).tobytes() for flags in found], pa.binary())})


def answered(asked: DataFrame, name: str) -> DataFrame:
    """One row for each block with the answers to all its requests in order."""
    found = asked.groupBy("share").applyInArrow(answers, "share int, block long, size int, bits binary")
    return found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("share", "size", "bits"))).alias(name))


def flags_of(answer: list[dict] | None) -> np.ndarray:
    return np.concatenate([np.zeros(0, bool), *(
        np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=part["size"]).astype(bool) for part in answer or ())])


def each_block(work: Callable[[Block, dict], pa.RecordBatch]):
    """Apply ``work`` to one block at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1).to_pylist()[0]
                yield work(Block(one.pop("rows"), known), one)

    return run


def without_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with kept_text (the words that stay, joined by single spaces), n_words and n_removed.

    Words are what stands between ASCII white space. Windows are judged on the texts as they came, not on
    what is left of them. A null text has no words. Columns of the three names are replaced.
    """
    if window_words < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    session = documents.sparkSession
    shared_root(session)
    documents = documents.drop("kept_text", "n_words", "n_removed")
    shares = int(session.conf.get("spark.sql.shuffle.partitions"))
    blocks = documents.mapInArrow(to_blocks, "rows binary").withColumn("block", F.monotonically_increasing_id()).checkpoint()

    anchors = answered(blocks.mapInArrow(each_block(
        lambda block, row: requests(row["block"], block.anchors(window_words)[1], shares)), REQUESTS), "anchors").checkpoint()
    with_anchors = blocks.join(anchors, "block", "left")
    windows = answered(with_anchors.mapInArrow(each_block(lambda block, row: requests(
        row["block"], block.windows(window_words, flags_of(row["anchors"]))[1], shares)), REQUESTS), "windows")

    def kept(block: Block, row: dict) -> pa.RecordBatch:
        starts, hashes = block.windows(window_words, flags_of(row["anchors"]))
        starts = starts[repeated(hashes, flags_of(row["windows"]))]
        depth = np.zeros(len(block.left) + 1, np.int64)
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + window_words, -1)
        stays = np.cumsum(depth)[:-1] == 0
        texts, removed = [], []
        for words, end in zip(block.words, block.ends.tolist()):
            stay = stays[end - len(words):end]
            removed.append(len(words) - int(stay.sum()))
            texts.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(stay).tolist()]))
        table = (block.table.append_column("kept_text", pa.array(texts, pa.binary()).cast(pa.string()))
                 .append_column("n_words", pa.array([len(words) for words in block.words], pa.int64()))
                 .append_column("n_removed", pa.array(removed, pa.int64())))
        return table.combine_chunks().to_batches()[0]

    schema = documents.withColumns({"kept_text": F.lit(""), "n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return with_anchors.join(windows, "block", "left").mapInArrow(each_block(kept), schema)


def drop_repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``. Texts without any stay exactly as they are."""
    found = without_repeats(documents, window_words)
    changed = F.col("n_removed") > 0
    result = found.withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return result.select(*documents.columns)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them repeated passages cover, and the SHA-256 of the rest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
