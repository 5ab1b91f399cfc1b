"""Passages that repeat the same few words over and over: periodic runs, found exactly.

A run is a stretch of words in which words ``period`` apart are equal, which no neighbour extends, and which holds its period
at least ``LEAST_TIMES`` times and ``LEAST_WORDS`` words. Its start and the place one period later begin alike for longer than
they are apart, then differ, and have different words on their left: a maximal pair.

Such pairs are gathered in a tree of the places that begin alike, built from the suffix array and the lengths that neighbours
in it share. From the longest shared beginnings down, nodes merge the places of their children, in text order with the word left of
each, the smaller into the larger. Places that begin alike and overlap this much lie evenly spaced, and all but the first
have the same left word. So only neighbours in text order can be a run's pair, and no group of equal beginnings is compared pair by pair.

Words are what stands between ASCII white space and compare by 64-bit hashes. A null text has none. Every text is searched
whole, in one task; memory grows with the longest one, by about 300 bytes a word. Texts without five words that occur twice end early.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from storylake.llm.words import MIX, WordHashes, texts_of

LEAST_TIMES = 4
LEAST_WORDS = 6
SHARED = LEAST_WORDS - 1  # words that a run's pair has in common at least
ADDED = "n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Places of a text in the order of what follows them; a text's end comes first."""
    size, step = len(words), 1
    rank = np.unique(words, return_inverse=True)[1] + 1
    while True:
        ahead = np.zeros(size, np.int64)
        ahead[:max(size - step, 0)] = rank[step:]
        keys = rank * (size + 1) + ahead
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[1], np.cumsum(np.diff(keys[order]) != 0) + 1])
        rank[order] = new
        if new[-1] == size:
            return order
        step *= 2


def shared_beginnings(words: list[int], order: list[int], repeated: list[int]) -> dict[int, int]:
    """For the ``repeated`` places: how many words each has in common with the place before it in ``order``."""
    before = dict(zip(order[1:], order))
    shared, size, same, last = {}, len(words), 0, -1
    for place in repeated:
        same = max(same - 1, 0) if place == last + 1 else 0
        last, other = place, before.get(place, size)
        while max(place, other) + same < size and words[place + same] == words[other + same]:
            same += 1
        shared[place] = same
    return shared


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    starts = len(words) - SHARED + 1
    mixed = np.zeros(starts, np.uint64)
    for place in range(SHARED):
        mixed = (mixed ^ words[place:place + starts]) * MIX
    by_value = np.argsort(mixed)
    equal = np.flatnonzero(np.diff(mixed[by_value]) == 0)
    if not len(equal):
        return []
    repeated = np.unique(np.concatenate([by_value[equal], by_value[equal + 1]])).tolist()
    order, values = suffix_order(words).tolist(), words.tolist()
    shared = shared_beginnings(values, order, repeated)
    periods: dict[tuple[int, int], int] = {}

    def merged(one: list[int], other: list[int], same: int) -> list[int]:
        """Places of two nodes of which any two have exactly ``same`` words in common."""
        small, large = sorted((one, other), key=len)
        furthest = same // (LEAST_TIMES - 1)
        for place in small:
            at = bisect(large, place)
            for neighbour in large[max(at - 1, 0):at + 1]:
                start, period = min(place, neighbour), abs(place - neighbour)
                if period <= furthest and (start == 0 or values[start - 1] != values[start + period - 1]):
                    stretch = start, same + period
                    periods[stretch] = min(periods.get(stretch, period), period)
        if len(small) > 8:
            large += small
            large.sort()
        else:
            for place in small:
                insort(large, place)
        return large

    waiting: list[tuple[int, list[int]]] = []  # nodes that share ever more words with what comes next
    node: list[int] = []
    for place in order:
        same = shared.get(place, 0)
        while waiting and waiting[-1][0] > same:
            depth, places = waiting.pop()
            node = merged(places, node, depth)
        if same < SHARED:
            node = [place]
            continue
        if waiting and waiting[-1][0] == same:
            node = merged(waiting.pop()[1], node, same)
        waiting.append((same, node))
        node = [place]
    while waiting:
        depth, places = waiting.pop()
        node = merged(places, node, depth)
    return sorted((start, length, period) for (start, length), period in periods.items() if length >= LEAST_WORDS)


def with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the columns of ``periodic_runs``."""
    hashes = WordHashes()
    for batch in batches:
        sizes, ends, runs, kept = [], [0], [], []
        for words in map(bytes.split, texts_of(batch.column("text"))):
            found = find_runs(hashes.of(words))
            sizes.append(len(words))
            runs += found
            ends.append(len(runs))
            if found:
                stays = np.ones(len(words), bool)
                for start, length, period in found:
                    stays[start + period:start + length] = False
                words = [words[place] for place in np.flatnonzero(stays).tolist()]
            kept.append(b" ".join(words))
        parts = [pa.array(column) for column in np.array(runs, np.int64).reshape(-1, 3).T]
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(sizes, pa.int64()), listed, pa.array(kept, pa.binary()).cast(pa.string())],
            [*batch.schema.names, "n_words", "runs", "collapsed_text"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` (text, ...) with n_words, runs (start, length, period) and collapsed_text. Columns of these names are replaced.

    ``collapsed_text`` has the words joined by single spaces, of every run the first period only.
    """
    documents = documents.drop("n_words", "runs", "collapsed_text")
    columns = T.StructType([*documents.schema, *T.StructType.fromDDL(ADDED)])
    return documents.mapInArrow(with_runs, columns)


def strongest(runs: Column) -> Column:
    """The run that holds its period most often; of equals the first, then the one of the shorter period. Null without runs."""
    def order(one: Column, other: Column) -> Column:
        more = other["length"] * one["period"] - one["length"] * other["period"]
        return F.when(more != 0, F.signum(more)).when(
            one["start"] != other["start"], F.signum(one["start"] - other["start"])).otherwise(
            F.signum(one["period"] - other["period"])).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))
