"""Document fingerprints by SpotSigs: what follows the common words of a text, wherever in it.

At every anchor, one of the most common words of four languages, a chain of the next ``CHAIN`` content words is
taken, leaving out other common words. The hashes of all chains are the document's signature set. Navigation and
lists hold few anchors, so prose decides. Two sets are compared by their Jaccard similarity.

``similar_sets`` finds all pairs of sets that reach a threshold. A set's size falls into one of a row of classes, each
``threshold`` times as wide as the next; sets further apart than neighbouring classes can't reach the threshold and aren't
compared. Nor are sets that share none of their rarest signatures: so many of each set are looked up that two sets without a
common one among them differ too much.

In a text without any common word every word is an anchor. A text with fewer words than a chain has one signature of
all its words. Null counts as empty; empty texts equal each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storylake.llm.words import WordHashes, mixed, spelled
from storylake.session import read_table, shared_root

# Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from has have he in is it of on or that the they this to was were will with
als auf aus das dem den der des die ein eine er es für im in ist mit nicht sich sie und von war zu
au aux avec ce dans de des du elle en est et il la le les ne pas pour qui que sur un une
al como con de del el en es la las lo los no para pero por que se su un una y
""".split()
CHAIN = 2
THRESHOLD = 0.8
ROUNDING = 1e-9  # keeps pairs that reach the threshold exactly
STEP = np.uint64(0xD6E8FEB86659FD93)
SIGNATURE = np.dtype(">u4")


class Signatures:
    """Signature sets of texts, as ascending 32-bit numbers."""

    def __init__(self, anchors: list[str]):
        self.known = WordHashes()
        self.anchors = np.sort(self.known.of([word.encode() for word in anchors]))

    def of(self, text: str) -> np.ndarray:
        words = self.known.of(spelled(text.encode("utf-8", "replace")))
        common = self.anchors[np.searchsorted(self.anchors, words) % len(self.anchors)] == words
        if common.any():
            content, anchors = words[~common], np.flatnonzero(common)
            following = np.cumsum(~common)[anchors]
        else:
            content, anchors = words, np.arange(len(words))
            following = anchors + 1
        whole = following + CHAIN <= len(content)
        chains, following = words[anchors[whole]], following[whole]
        for place in range(CHAIN):
            chains = mixed(chains * STEP + content[following + place])
        if not len(chains):
            chains = mixed(np.bitwise_xor.reduce(mixed(words + np.arange(len(words), dtype=np.uint64) * STEP), keepdims=True)
                           if len(words) else np.zeros(1, np.uint64))
        return np.unique((chains >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 if their sizes keep it below ``at_least``."""
    if min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def with_signatures(documents: DataFrame, anchors: list[str] = ANCHORS) -> DataFrame:
    """``documents`` with ``signatures``, the set of each text, and ``set_id``, equal for equal sets."""
    @F.arrow_udf("array<long>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = Signatures(anchors)
        for texts in batches:
            yield pa.array([found.of(text or "").astype(np.int64) for text in texts.to_pylist()], pa.list_(pa.int64()))

    return documents.withColumn("signatures", sets("text")).withColumn(
        "set_id", F.sha2(F.array_join("signatures", ",").cast("binary"), 256))


def similar_sets(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """All pairs (set_id, other_id, likeness) of different sets whose likeness is ``threshold`` (over 0, under 1) or more.

    Takes the rows of ``with_signatures``. Each pair comes once. Documents with one set_id are alike without a pair.
    """
    shared_root(documents.sparkSession)
    sets = documents.select("set_id", "signatures").dropDuplicates(["set_id"]).checkpoint()
    single = sets.select("set_id", F.explode("signatures").alias("signature"))
    ranked = (single.join(single.groupBy("signature").agg(F.count(F.lit(1)).alias("sets")), "signature")
              .groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("sets", "signature"))).alias("rarest")))
    size = F.size("rarest")
    looked_up = (size - F.ceil(size * threshold - ROUNDING) + 1).cast("int")
    size_class = F.floor(F.log(size.cast("double")) / (-math.log(threshold) * (1 + ROUNDING)))
    keys = ranked.select("set_id", size.alias("size"), size_class.alias("size_class"), F.explode(
        F.slice("rarest", F.lit(1), looked_up)).alias("rare")).select("set_id", "size", "size_class", "rare.signature").checkpoint()
    larger = keys.select("signature", "size_class", F.col("set_id").alias("other_id"), F.col("size").alias("other_size"))
    smaller = keys.withColumn("own_class", F.col("size_class")).withColumn(
        "size_class", F.explode(F.array(F.col("size_class"), F.col("size_class") + 1)))
    once = (F.col("own_class") < F.col("size_class")) | (F.col("set_id") < F.col("other_id"))
    near = F.least("size", "other_size") >= F.greatest("size", "other_size") * threshold - ROUNDING
    pairs = smaller.join(larger, ["signature", "size_class"]).where(once & near).select("set_id", "other_id").distinct()
    others = sets.select(F.col("set_id").alias("other_id"), F.col("signatures").alias("others"))
    shared = F.size(F.array_intersect("signatures", "others"))
    return (pairs.join(sets, "set_id").join(others, "other_id")
            .select("set_id", "other_id", (shared / (F.size("signatures") + F.size("others") - shared)).alias("likeness"))
            .where(F.col("likeness") >= threshold))


def written(signatures: np.ndarray) -> str:
    return signatures.astype(SIGNATURE).tobytes().hex()


def ranges_of(starts: list[int], doc_id: Column | str) -> Column:
    """The range a document belongs to, and for the first of a range also the one before, which needs to see it."""
    firsts = np.array(starts, np.int64)

    @F.arrow_udf("array<struct<range: int, ahead: boolean>>")
    def ranges(doc_ids: pa.Array) -> pa.Array:
        ids = doc_ids.to_numpy()
        own = np.searchsorted(firsts, ids, "right") - 1
        return pa.array([[(r, False), ((r - 1) % len(firsts), True)] if first else [(r, False)] for r, first in zip(
            own.tolist(), (firsts[own] == ids).tolist())], pa.list_(pa.struct([("range", pa.int32()), ("ahead", pa.bool_())])))

    return ranges(doc_id)


def with_next(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) dealt into sorted ranges, each followed by the first document of the next.

    The least doc_id follows the largest. Null ids come first. Documents with one id are in order of their text.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    found = documents.select(order.alias("order")).agg(F.percentile_approx("order", shares, 20 * ranges)).first()[0]
    least = documents.select(F.min(order)).first()[0]
    starts = sorted({least, *(found or ())} - {None})
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("order"))
            .withColumn("place", F.explode(ranges_of(starts, "order")))
            .select("place.range", "place.ahead", "order", "doc_id", "text")
            .repartition(ranges, "range").sortWithinPartitions("range", "ahead", "order", "text"))


def compare_neighbours(anchors: list[str]):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, held = Signatures(anchors), None
        for batch in batches:
            rows = []
            for share, ahead, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("range", "ahead", "doc_id", "text"))):
                if ahead and held is None:
                    continue
                own = signatures.of(text)
                if held:
                    rows.append(edited_row(signatures, *held, text, own))
                held = None if ahead else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist(rows, COMPARED)

    return compared


COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                      ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def edited_row(signatures: Signatures, doc_id: int | None, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> dict:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed = signatures.of(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": written(own), "edited_fingerprint": written(changed),
            "near_edited": likeness(own, changed), "near_next": likeness(own, next_own)}


def document_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its second half taken from the next document.

    ``near_edited`` and ``near_next`` say how like the document's fingerprint is to the edited text's and to the next document's.
    """
    rows = with_next(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select("range", "ahead", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        compare_neighbours(ANCHORS), "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
