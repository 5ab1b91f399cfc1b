"""Source mixing, conversation prefixes and periodic runs, held against plain versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storylake.llm import mixing, periods, prefixes


@pytest.fixture(scope="module")
def documents(spark):
    # Sizes from none to long, a source of its own for null, repeated rows, and columns named like the operators' own.
    draw = random.Random(4)
    rows = [(i, " ".join(["w"] * draw.choice([0, 1, 5, 40, 300])), draw.choice(["b", "a", "é", None, "", "b", "b"]), 1, 2) for i in range(400)]
    rows += rows[:7] + [(None, None, "a", 1, 2), (None, "x y", None, 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target int, words int")


def test_mix_meets_targets(documents):
    rows = mixing.mixed(documents).collect()
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    order = sorted(by_source, key=lambda source: (source is None, (source or "").encode()))
    sizes = {source: sum(r.size for r in by_source[source]) for source in order}
    weights = dict(zip(order, (3, 1, 2) * 2))
    targets, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:  # share, take out what is over its limit, share again
        unit = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * unit > 2 * sizes[s]}
        targets.update((s, 2.0 * sizes[s] if over else weights[s] * unit) for s in over or free)
        left -= sum(targets[s] for s in over)
        free = free - over if over else set()
    assert len(rows) == documents.count()
    for source, members in by_source.items():
        assert all(r.target == pytest.approx(targets[source]) and r.source_size == sizes[source] for r in members)
        assert abs(sum(r.taken for r in members) - targets[source]) <= 8  # whole words of repeated rows
        assert all(0 <= r.taken <= 2 * r.size for r in members)
        cut = {r.doc_id for r in members if r.size and r.taken % r.size}
        assert len(cut) <= 1
    assert Counter(rows) == Counter(mixing.mixed(documents.repartition(5)).collect())


def test_mixed_texts_hold_the_taken_words(documents):
    mix = mixing.mixed_texts(documents)
    assert mix.columns == documents.columns
    words = mix.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == sum(r.taken for r in mixing.mixed(documents).collect())


def test_empty_tables(spark, documents):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert mixing.mixed(documents.limit(0)).isEmpty() and prefixes.prefix_trie(turns).isEmpty()
    assert periods.periodic_runs(documents.limit(0)).isEmpty()


def test_trie_matches_plain_version(spark):
    draw = random.Random(6)
    # Made-up chat turns with shared beginnings, copies, null turn numbers, and a conversation without turns.
    rows = [(conv, turn, draw.choice(["u", None]), draw.choice(["a", "é", None])) for conv in range(40) for turn in range(draw.randrange(1, 6))]
    rows += [(5, None, "u", "first"), (5, 99, "u", "a"), (None, 1, "u", "lost")]
    rows += [(conv, turn, "u", "same") for conv in range(100, 110) for turn in range(12)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    everyone = spark.createDataFrame([(conv,) for conv in {r[0] for r in rows} | {77}], "conv_id long")
    told = {77: []}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        told.setdefault(conv, []).append((role or "", text or ""))
    del told[None]
    nodes = defaultdict(list)
    for conv, turns_of in told.items():
        for depth in range(len(turns_of) + 1):
            nodes[tuple(turns_of[:depth])].append(conv)
    below = lambda top: [node for node in nodes if node[:len(top)] == top]
    children = Counter(node[:-1] for node in nodes if node)
    expected = Counter()
    for node, members in nodes.items():
        ends = ",".join(str(conv) for conv in sorted(members) if len(told[conv]) == len(node))
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n)
        expected[min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children[node],
                 sum(not children[n] for n in below(node)), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    got = Counter(map(tuple, prefixes.prefix_trie(turns, everyone).collect()))
    assert got == expected


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_plain_version():
    draw = random.Random(1)
    for trial in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randrange(0, 40))]
        if trial % 3 == 0:
            words[10:10] = [draw.randrange(4) for _ in range(draw.randrange(1, 8))] * draw.randrange(1, 9)
        assert periods.find_runs(np.array(words, np.uint64)) == plain_runs(words)


def test_runs_collapse_and_the_strongest_counts(spark):
    texts = ["x " + "a b " * 5 + "\n c", None, "", "z " * 20_000, "a a a a a a b b b b b b"]
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in periods.periodic_runs(table).withColumn("best", periods.strongest(F.col("runs"))).collect()}
    assert rows[0].collapsed_text == "x a b c" and [tuple(r) for r in rows[0].runs] == [(1, 10, 2)]
    assert (rows[1].n_words, rows[1].runs, rows[1].best, rows[2].collapsed_text) == (0, [], None, "")
    assert tuple(rows[3].best) == (0, 20_000, 1) and rows[3].collapsed_text == "z"
    assert tuple(rows[4].best) == (0, 6, 1) and rows[4].collapsed_text == "a b"
