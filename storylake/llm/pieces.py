"""Encoding texts as ids of a SentencePiece vocabulary, and decoding them, by a streaming Viterbi search.

The best segmentation of a text has the greatest sum of piece scores. The search keeps only the positions that a
piece can still reach back to, as many as the longest piece has characters. Whenever the best paths to all of
them run through one boundary, the ids before it are final and are given out, so memory doesn't grow with the text.
Characters that are not in the vocabulary are written as their bytes, at a cost above any piece's.

Where no piece has two neighbouring characters side by side, all paths meet between them. In most vocabularies this
holds at the start of every word, so that texts fall into words and parts of words whose ids are remembered.

Decoding gives back exactly the text that was encoded. A null text counts as empty and has no ids.

The ids are those of the best segmentation by the scores in the model file. In a vocabulary learned by merging pairs, scores are
ranks of merges, and the encoder that belongs to it applies merges in order; its ids differ from these for many texts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from storylake.llm.words import LEARNED_WORDS
from storylake.session import read_table

SPACE = "▁"
ESCAPED = "\ud800"  # stands for SPACE in the text itself; no valid text has it
WORD = re.compile(f"{SPACE}*[^{SPACE}]*")
BYTE_COST = 10.0
DECODED_IDS = 1 << 17


@dataclass
class Vocabulary:
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        self.reach: dict[str, int] = {}  # last three characters of longer pieces to the length of the longest such piece
        for piece in self.pieces:
            self.reach[piece[-3:]] = max(len(piece), self.reach.get(piece[-3:], 0))
        self.byte_score = min((score for _, score in self.pieces.values()), default=0.0) - BYTE_COST
        self.joined = {piece[i - 1:i + 1] for piece in self.pieces for i in range(1, len(piece))}
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)

    def texts(self) -> list[bytes]:
        """What every id stands for."""
        found = {number: piece.replace(SPACE, " ").encode() for piece, (number, _) in self.pieces.items()}
        found |= {number: bytes([value]) for value, number in enumerate(self.byte_ids)}
        return [found.get(number, b"") for number in range(max(found) + 1)]


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a model file with their scores; control pieces are left out."""
    model = SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    return Vocabulary(
        {model.id_to_piece(i): (i, model.get_score(i)) for i in numbers
         if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))},
        [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])


def segment(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of the best segmentation of ``text``, in which spaces are written as ``SPACE``.

    Scores are kept for ``longest`` positions. Where the paths' last pieces start is kept from the last common boundary on, and
    looked through for a new one whenever that part has doubled, so a run of equal characters takes time in proportion to its length.
    """
    pieces, longest, reach = vocabulary.pieces, vocabulary.longest, vocabulary.reach.get
    scores = [0.0]  # of the best paths to the last positions, the latest at the end
    origins = array("q", [0])  # for every position from ``final`` on: where the last piece of the best path to it starts
    final, look_at = 0, 2 * longest
    for end in range(1, len(text) + 1):
        last = text[end - 1]
        best, origin = float("-inf"), end - 1
        if last not in pieces:
            best = scores[-1] + len(written_bytes(last)) * vocabulary.byte_score
        for start in range(max(final, end - reach(text[max(end - 3, 0):end], 2)), end):
            piece = pieces.get(text[start:end])
            if piece is not None and scores[start - end] + piece[1] > best:
                best, origin = scores[start - end] + piece[1], start
        scores.append(best)
        origins.append(origin)
        if len(scores) > 4 * longest:
            del scores[:-longest]
        if end < look_at and end < len(text):
            continue
        ends = {end} if end == len(text) else set(range(end - longest + 1, end + 1))
        while len(ends) > 1:  # step back from the furthest end until all paths meet
            furthest = max(ends)
            ends.remove(furthest)
            ends.add(origins[furthest - final])
        boundary = position = ends.pop()
        path = []
        while position > final:
            path.append(position)
            position = origins[position - final]
        for start, stop in zip([final, *path[:0:-1]], reversed(path)):
            if text[start:stop] in pieces:
                yield pieces[text[start:stop]][0]
            else:
                yield from (vocabulary.byte_ids[value] for value in written_bytes(text[start:stop]))
        del origins[:boundary - final]
        final = boundary
        look_at = end + max(longest, end - final)


def segment_short(text: str, vocabulary: Vocabulary) -> array:
    """What ``segment`` gives, for texts short enough to keep the scores of all positions. Most words are."""
    pieces, reach = vocabulary.pieces, vocabulary.reach.get
    found, scores, origins = pieces.get, [0.0], [0]
    for end in range(1, len(text) + 1):
        best, origin = float("-inf"), end - 1
        if text[origin] not in pieces:
            best = scores[origin] + len(written_bytes(text[origin])) * vocabulary.byte_score
        for start in range(max(0, end - reach(text[max(end - 3, 0):end], 2)), end):
            if (piece := found(text[start:end])) and (score := scores[start] + piece[1]) > best:
                best, origin = score, start
        scores.append(best)
        origins.append(origin)
    ids, end = array("i"), len(text)
    while end:  # from the last piece to the first
        start = origins[end]
        if piece := found(text[start:end]):
            ids.append(piece[0])
        else:
            ids.extend(vocabulary.byte_ids[value] for value in reversed(written_bytes(text[start:end])))
        end = start
    ids.reverse()
    return ids


def written_bytes(character: str) -> bytes:
    return (SPACE if character == ESCAPED else character).encode()


class PieceIds(dict):
    """Part of a text to its ids, as bytes. As a broadcast value, a Python worker's tasks share what it remembers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, part: str) -> bytes:
        joined = self.vocabulary.joined
        cuts = [i for i in range(1, len(part)) if part[i - 1:i + 1] not in joined]
        if cuts:
            ids = b"".join(self[part[a:b]] for a, b in zip([0, *cuts], [*cuts, len(part)]))
        else:
            short = len(part) <= 4 * self.vocabulary.longest
            ids = (segment_short(part, self.vocabulary) if short else array("i", segment(part, self.vocabulary))).tobytes()
        if len(part) <= 4 * self.vocabulary.longest:
            if len(self) >= LEARNED_WORDS:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        line = SPACE + text.replace(SPACE, ESCAPED).replace(" ", SPACE)
        return b"".join(map(self.__getitem__, WORD.findall(line) if self.vocabulary.words_apart else [line]))


def piece_ids(vocabulary: Vocabulary, text: Column | str, spark: SparkSession) -> Column:
    """Ids of a text."""
    shared = spark.sparkContext.broadcast(PieceIds(vocabulary))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            ids = [known.encode(text or "") for text in texts.to_pylist()]
            ends = np.cumsum([0] + [len(one) // 4 for one in ids], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encoded(text)


def decode(lists: pa.ListArray, texts: list[bytes]) -> pa.Array:
    """Texts of lists of ids, where ``texts`` has what each id stands for. Works on ``DECODED_IDS`` ids at a time."""
    sizes = np.array([len(text) for text in texts], np.int64)
    starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(texts), np.uint8)
    all_ids = lists.flatten().to_numpy()
    written = []
    for first in range(0, len(all_ids), DECODED_IDS):
        ids = all_ids[first:first + DECODED_IDS]
        ends = np.cumsum(sizes[ids])
        written.append(letters[np.repeat(starts[ids] - ends + sizes[ids], sizes[ids]) + np.arange(ends[-1])].tobytes())
    text = b"".join(written)
    edges = np.concatenate([[0], np.cumsum(sizes[all_ids])])[
        np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])].tolist()
    return pa.array([text[start + 1:end] for start, end in zip(edges, edges[1:])], pa.binary()).cast(pa.string())


def piece_text(vocabulary: Vocabulary, ids: Column | str) -> Column:
    """Text of ids that ``piece_ids`` made."""
    texts = vocabulary.texts()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield decode(lists, texts)

    return decoded(ids)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every document and the SHA-256 of the text decoded from them."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", piece_ids(vocabulary, "text", spark).alias("ids"))
    return documents.select("doc_id", F.size("ids").alias("n_ids"), "ids",
                            F.sha2(piece_text(vocabulary, "ids").cast("binary"), 256).alias("decoded_sha256"))
