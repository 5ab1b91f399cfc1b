"""Packing tokenised documents into training sequences of balanced attention cost.

A document's ids are cut into pieces, each of which lies in one sequence. What fills whole sequences is cut
off first. The rest is placed by descending estimated cost, linear plus quadratic in length: each piece goes
to the cheapest sequence that has room for all of it, or else fills up the cheapest one with any room and goes on in the
next. Sequences hold ``length`` ids; the last ones of a pool are shorter powers of two, so that all are full.

Documents are packed in pools of about ``POOL_TOKENS`` ids within a task. Nothing is shuffled, and a task
holds one pool at a time. Null texts count as empty; an empty document has its end mark only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from storylake.session import read_table

LENGTH = 2_048
END_ID = 1
POOL_TOKENS = 1 << 21
TEXT_BYTES = 4 << 20  # of text whose different words are encoded together
KNOWN_WORDS = 1 << 17
ENCODED_WORDS = 1 << 14  # words that the tokenizer gets as one text
MARKS = b".,;:!?%$#&*"
QUADRATIC = 1 / 1_024  # cost of attention between two ids, where an id alone costs 1
ID = np.dtype("<u4")
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of texts by way of their different words, each of which is encoded once for many texts.

    Words are lower-cased text between ASCII white space. The tokenizer ignores case, never joins text across white space and
    takes a run of letters whole. As a broadcast value, this goes on learning from one task of a Python worker to the next.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @cached_property
    def letters(self) -> Tokenizer:
        """For words that are lower-case letters only. Made where it is used, so that both share one vocabulary in memory."""
        plain = Tokenizer(self.tokenizer.model)
        plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return plain

    @cached_property
    def last(self) -> np.ndarray:
        """Whether each id ends a word, as far as the vocabulary tells."""
        suffix, known = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        last = np.zeros(max(known.values()) + 1, bool)
        last[[number for token, number in known.items() if suffix and token.endswith(suffix)]] = True
        return last

    def of_texts(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text; a null counts as empty."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        words = split.values.cast(pa.binary()).dictionary_encode()
        ids = pa.array(self.of_words(listed(words.dictionary)), pa.large_binary()).take(words.indices)
        return listed(pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())))

    def of_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of different words.

        Marks right after an ASCII letter or digit are tokens of their own, so that ``boat,`` needs only ``boat``.
        """
        bases = [base if (base := word.rstrip(MARKS))[-1:].isalnum() else word for word in words]
        marks = [word[len(base):] for word, base in zip(words, bases)]
        found = self.of_parts({*bases, *marks})
        return [found[base] + found[mark] for base, mark in zip(bases, marks)]

    def of_parts(self, parts: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words and marks. Those met lately are remembered: the older half is given up when the newer one is full."""
        found = {part: ids for part in parts if (ids := self.newer.get(part) or self.older.get(part))}
        found |= self.encoded(list(parts - found.keys()))
        if len(self.newer) >= KNOWN_WORDS:
            self.older, self.newer = self.newer, {}
        self.newer |= found
        return found

    def encoded(self, parts: list[bytes]) -> dict[bytes, bytes]:
        """Ids of different words and marks. Most are plain letters, which need none of the tokenizer's clean-up."""
        found: dict[bytes, bytes] = {}
        for start in range(0, len(parts), ENCODED_WORDS):
            plain, other = {}, {}
            for part in parts[start:start + ENCODED_WORDS]:
                written = part.decode("utf-8", "replace")
                letters = written.isalpha() and written.islower() and is_normalized("NFC", written)
                (plain if letters else other)[part] = written
            ids = np.array(self.letters.encode_batch_fast([" ".join(plain.values())], add_special_tokens=False)[0].ids, ID)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(plain):
                found.update(zip(plain, between(ids, [0, *ends.tolist()])))
            else:
                other |= plain
            found.update(zip(other, self.by_offsets(list(other.values()))))
        return found

    def by_offsets(self, words: list[str]) -> Iterator[bytes]:
        """Ids of any words, encoded as one text and told apart by where they start."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        places = np.array([start for start, _ in encoded.offsets], np.int64)
        return between(np.array(encoded.ids, ID), np.searchsorted(places, np.cumsum([0] + [len(word) + 1 for word in words])).tolist())


def between(ids: np.ndarray, edges: list[int]) -> Iterator[bytes]:
    """What lies between each edge and the next."""
    held = ids.tobytes()
    return (held[4 * start:4 * end] for start, end in zip(edges, edges[1:]))


def listed(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``TEXT_BYTES`` of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1).tolist(), len(batch)]
    return (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]))


def capacities(tokens: int, length: int) -> np.ndarray:
    """Sizes of sequences that hold exactly so many ids: full ones, then powers of two."""
    full, rest = divmod(tokens, length)
    return np.array([length] * full + [1 << bit for bit in range(length.bit_length(), -1, -1) if rest >> bit & 1], np.int64)


def pack(sizes: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of the given sizes: (document, start, length, sequence, offset) of every piece."""
    sequence = 0
    for document in np.flatnonzero(sizes >= length).tolist():
        for start in range(0, int(sizes[document]) - length + 1, length):
            yield document, start, length, sequence, 0
            sequence += 1
    rest = sizes % length
    room = capacities(int(rest.sum()), length)
    used, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    for document in np.argsort(-(rest + QUADRATIC * rest * rest), kind="stable").tolist():
        left, start = int(rest[document]), int(sizes[document] - rest[document])
        while left:
            fits = np.flatnonzero(room >= left)
            if not len(fits):
                fits = np.flatnonzero(room)
            best = int(fits[np.argmin(cost[fits])])
            size = min(left, int(room[best]))
            yield document, start, size, sequence + best, int(used[best])
            room[best] -= size
            used[best] += size
            cost[best] += size + QUADRATIC * size * size
            left, start = left - size, start + size


def pack_batches(shared: Broadcast[WordIds], length: int, pool_tokens: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first = shared.value, TaskContext.get().partitionId() << 40
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        waiting = 0
        for part in chain.from_iterable(map(slices, batches)):
            for doc_id, found in zip(part.column("doc_id").to_pylist(), words.of_texts(part.column("text"))):
                doc_ids.append(doc_id)
                ids.append(found + END_ID.to_bytes(4, "little"))
                waiting += len(ids[-1]) // 4
                if waiting >= pool_tokens:
                    packed = pool(doc_ids, ids, first)
                    first += 1 + max(packed.column("sequence_id").to_pylist()) - first
                    yield packed
                    doc_ids, ids, waiting = [], [], 0
        if ids:
            yield pool(doc_ids, ids, first)

    def pool(doc_ids: list[int | None], ids: list[bytes], first: int) -> pa.RecordBatch:
        pa.default_memory_pool().release_unused()  # else a worker keeps what the texts took, even when idle
        sizes = np.array([len(one) // 4 for one in ids], np.int64)
        document, start, size, sequence, offset = (np.array(column) for column in zip(*pack(sizes, length)))
        cut = [ids[d][4 * a:4 * (a + n)] for d, a, n in zip(document.tolist(), start.tolist(), size.tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()).take(pa.array(document)), pa.array(start), pa.array(size), pa.array(cut, pa.binary()),
             pa.array(sizes[document]), pa.array(sequence + first), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return pieces


def pack_documents(documents: DataFrame, tokenizer_json: str, length: int = LENGTH,
                   pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Pieces of ``documents`` (doc_id, text), with their ids as little-endian 32-bit integers.

    ``start`` is a piece's place in its document, ``offset`` its place in its sequence, ``doc_tokens`` the
    number of the document's ids with its end mark. ``length`` has to be a power of two.
    """
    shared = documents.sparkSession.sparkContext.broadcast(WordIds(Tokenizer.from_str(tokenizer_json)))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_batches(shared, length, pool_tokens), PIECES)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, by default from the folder that TOKENIZER_DIR names. It travels with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum in place of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
