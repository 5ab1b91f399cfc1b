"""Toxicity of a text by two Kneser-Ney models of how words are spelled, one of toxic and one of ordinary texts.

An expression is a run of ``ORDER`` bytes inside a lower-cased word, its start and end included, so
inflected and newly coined forms share evidence with the stems they are built on. Each class counts
in how many texts of it an expression's words occur. Both models discount their counts and back off
from run to shorter run by Kneser-Ney continuation counts; at the shortest, the two classes share one
distribution. A rare expression therefore weighs about the same in both and says little.

A text's raw score is the difference between its toxic and its ordinary log-likelihood, divided by
length, in the passage of ``PASSAGE`` words where that is greatest: a long text does not dilute an insult.
A logistic curve, fitted on labelled texts left out of the counts, turns it into a probability.

Null and empty texts have no words and get the score of a text without evidence. Labels that are null
are ignored; of several labels for one document the largest counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storylake.llm.words import KEPT_WORDS, spelled, texts_of
from storylake.session import read_table

ORDER = 5
DISCOUNT = 1.5
PASSAGE = 4
EDGE = b"\n"
PULL = 1e-3


def expressions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All expressions of some words, each as the number its bytes make up, and where each word's begin."""
    framed = np.frombuffer(b"".join([EDGE * (ORDER - 1) + word + EDGE for word in words]), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    first = np.arange(lengths.sum()) + np.repeat(np.arange(len(words)) * (ORDER - 1), lengths)
    runs = np.zeros(len(first), np.int64)
    for place in range(ORDER):
        runs = runs << 8 | framed[first + place]
    return runs, starts


def count_expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic) rows to partial counts of expressions by class."""
    seen = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(texts_of(batch.column("text")), batch.column("toxic").to_pylist()):
            seen[toxic].update(set(spelled(text)))
        if len(seen[0]) + len(seen[1]) > KEPT_WORDS:
            yield partial_counts(seen)
            seen = (Counter(), Counter())
    yield partial_counts(seen)


def partial_counts(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
    runs, texts = [], []
    for words in seen:
        found, starts = expressions(list(words))
        runs.append(found)
        texts.append(np.repeat(np.fromiter(words.values(), np.int64, len(words)), np.diff(starts, append=len(found))))
    toxic = np.repeat([0, 1], [len(found) for found in runs])
    distinct, place = np.unique(np.concatenate(runs), return_inverse=True)
    counts = np.zeros((2, len(distinct)), np.int64)
    np.add.at(counts, (toxic, place), np.concatenate(texts))
    return pa.RecordBatch.from_arrays([pa.array(distinct), *map(pa.array, counts)], ["expression", "ordinary", "toxic"])


@dataclass
class ToxicityModel:
    """Log-likelihood ratios and the logistic curve.

    ``orders`` holds, from the longest runs to those of two bytes: the runs in ascending order, the ratio of each
    one's last byte, the contexts (runs without their last byte) in ascending order, and the ratio of backing off after each.
    """

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    slope: float = 1.0
    offset: float = 0.0

    def words(self, words: list[bytes]) -> np.ndarray:
        """Toxic less ordinary log-likelihood of each word."""
        if not words:
            return np.zeros(0)
        runs, starts = expressions(words)
        ratios, left = np.zeros(len(runs)), np.arange(len(runs))
        for size, (known, ratio, contexts, backoff) in zip(range(ORDER, 1, -1), self.orders):
            value, seen = looked_up(known, ratio, runs)
            ratios[left] += value
            left, runs = left[~seen], runs[~seen]
            ratios[left] += looked_up(contexts, backoff, runs >> 8)[0]
            runs = shortened(runs, size)
        return np.add.reduceat(ratios, starts)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of every wanted key, zero for those that ``keys`` (ascending) lacks, and which it has."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    seen = keys[place] == wanted
    return np.where(seen, values[place], 0.0), seen


def shortened(runs: np.ndarray, size: int) -> np.ndarray:
    """Runs of ``size`` bytes without their first."""
    return runs & ((1 << 8 * (size - 1)) - 1)


def kneser_ney(runs: np.ndarray, counts: np.ndarray) -> ToxicityModel:
    """Both classes' interpolated models, as ratios, over whole expressions (ascending) and their counts (ordinary, toxic)."""
    levels = [(runs, counts)]
    for size in range(ORDER, 1, -1):
        runs, counts = levels[-1]
        shorter, place = np.unique(shortened(runs, size), return_inverse=True)
        levels.append((shorter, np.stack([np.bincount(place[of > 0], minlength=len(shorter)) for of in counts])))
    shorter, counts = levels.pop()
    likely = np.stack([counts.sum(axis=0) / counts.sum()] * 2)
    orders = []
    for size in range(2, ORDER + 1):
        runs, counts = levels.pop()
        contexts, starts, sizes = np.unique(runs >> 8, return_index=True, return_counts=True)
        total = 1.0 + np.add.reduceat(counts, starts, axis=1)
        kept_back = 1.0 + np.add.reduceat(np.minimum(counts, DISCOUNT), starts, axis=1)
        below = likely[:, np.searchsorted(shorter, shortened(runs, size))]
        likely = (np.maximum(counts - DISCOUNT, 0.0) + np.repeat(kept_back, sizes, axis=1) * below) / np.repeat(total, sizes, axis=1)
        share = kept_back / total
        orders.insert(0, (runs, np.log(likely[1] / likely[0]), contexts, np.log(share[1] / share[0])))
        shorter = runs
    return ToxicityModel(orders)


class WordScores(dict):
    """Word to its log-likelihood difference, remembered for ``KEPT_WORDS`` words or those of one text."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def of(self, words: list[bytes]) -> np.ndarray:
        new = list(set(filterfalse(self.__contains__, words)))
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = list(set(words))
        self.update(zip(new, self.model.words(new).tolist()))
        return np.fromiter(map(self.__getitem__, words), float, len(words))


def raw_score(text: bytes, scores: WordScores) -> float:
    words = spelled(text)
    sums = np.zeros(max(len(words), PASSAGE) + 1)
    np.cumsum(scores.of(words), out=sums[1:len(words) + 1])
    sums[len(words) + 1:] = sums[len(words)]
    return float((sums[PASSAGE:] - sums[:-PASSAGE]).max()) / PASSAGE


def fit_curve(raw: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of toxic over raw, with a slight pull to zero.

    Newton's method on standardised scores. A step that doesn't lower the loss is halved until it does, so it ends at the one optimum.
    """
    centre, spread = raw.mean(), raw.std() or 1.0
    x = np.column_stack([(raw - centre) / spread, np.ones(len(raw))])

    def loss(beta: np.ndarray) -> float:
        return np.logaddexp(0, x @ beta).sum() - toxic @ (x @ beta) + PULL * (beta @ beta) / 2

    beta = np.zeros(2)
    while True:
        p = np.exp(-np.logaddexp(0, -(x @ beta)))
        gradient = x.T @ (p - toxic) + PULL * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + PULL * np.eye(2), gradient)
        size = 1.0
        while loss(beta - size * step) >= loss(beta) and size > 1e-9:
            size /= 2
        if np.abs(gradient).max() < 1e-6 * len(raw) or size <= 1e-9:
            return float(beta[0] / spread), float(beta[1] - beta[0] * centre / spread)
        beta = beta - size * step


def toxic_score(model: ToxicityModel, text: Column | str, spark: SparkSession) -> Column:
    """Probability from 0 to 1 that a text is toxic."""
    slope, offset, orders = model.slope, model.offset, spark.sparkContext.broadcast(model.orders)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(ToxicityModel(orders.value))
        for texts in batches:
            raw = np.array([raw_score(text, scores) for text in texts_of(texts)], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(slope * raw + offset, -30, 30))))

    return score(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, label_rows: int = 250_000) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) whose ``labels`` (doc_id, toxic 0 or 1) are given.

    At most ``label_rows`` labels are used, the same ones each time; every expression of their texts counts.
    Without labels of both kinds, every text scores under a half.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(label_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    for_curve = F.pmod(F.xxhash64("text"), F.lit(4)) == 0  # equal texts stay together
    counts = (texts.where(~for_curve).select("text", "toxic")
              .mapInArrow(count_expressions, "expression long, ordinary long, toxic long")
              .groupBy("expression").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
              .toArrow())
    runs, *of_class = (counts.column(name).to_numpy() for name in ("expression", "ordinary", "toxic"))
    if not all(of.any() for of in of_class):
        return ToxicityModel([], 1.0, -1.0)
    order = np.argsort(runs)
    model = kneser_ney(runs[order], np.stack(of_class)[:, order])
    judged = texts.where(for_curve).select(toxic_score(model, "text", documents.sparkSession).alias("p"), "toxic").toArrow()
    p, toxic = judged.column("p").to_numpy(), judged.column("toxic").to_numpy()
    if 0 < toxic.sum() < len(toxic):
        model.slope, model.offset = fit_curve(np.log(p / (1 - p)), toxic)
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their id; their labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned(spark: SparkSession, tables_dir: str, documents: DataFrame) -> ToxicityModel:
    """A model of the labels that are not held out."""
    return fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score from 0 to 1, predicted 1 from a half up."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    score = toxic_score(learned(spark, tables_dir, documents), "text", spark)
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
