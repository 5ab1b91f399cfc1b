"""Operators on documents, held against plain versions on rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from storylake.llm import exact, near_copies, packing, passages, pieces, sharding, signatures, toxicity

SCHEMA = "doc_id long, text string, lang string, row_key string, n_words string, name string"


def table(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, text, None, "x", "y", None) for i, text in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    # Few different words, so that runs repeat; copies, repeated rows, nulls, white space and one long text.
    draw = random.Random(5)
    passage = " ".join(draw.choices("abcdefgh", k=60))
    made = [" ".join(draw.choices(["the", "of", "Sea", "boat,", "é☃", "x"], k=draw.randrange(0, 90))) for _ in range(60)]
    made += [passage, f"one two {passage} three", f"\t{passage}\n\n{passage}", None, "", " \n ", "word", "a b \x1f c"]
    return made + made[:9] + [" ".join(draw.choices("klmnopqrstuvw", k=30_000))]


def test_exact_groups(spark, texts, monkeypatch):
    monkeypatch.setattr(exact, "BLOCK_BYTES", 7)
    texts = [text if text is None else text[:300] for text in texts]
    got = {r.doc_id: r for r in exact.exact_groups(table(spark, texts)).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    for text, members in groups.items():
        for i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(members), len(members), i == max(members))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_copies_keeps_rows_whole(spark):
    documents = table(spark, ["same", "same", "other", None, "", "twice", "twice"], [1, 2, 3, None, 5, 6, 6])
    kept = exact.drop_exact_copies(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, "same"), (3, "other"), (5, ""), (6, "twice")]


def test_simhash_counts_every_shingle(monkeypatch):
    monkeypatch.setattr(near_copies, "COUNTED_SHINGLES", 7)
    draw = random.Random(1)
    for size in range(60):
        words = draw.choices(["A", "b", "cc", "Ä"], k=size)
        lower = [word.replace("A", "a").encode() for word in words]
        shingles = [b" ".join(lower[i:i + 4]) for i in range(max(size - 3, 1))]
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles] if words else [0]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_copies.simhash(" ".join(words).encode()) == want


def test_simhash_groups(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = draw.choices(words, k=300)
    texts = [None, "", " "]
    for _ in range(40):  # chains of small edits
        base = list(base)
        base[draw.randrange(300)] = draw.choice(words)
        texts.append(" ".join(base))
    texts += [" ".join(draw.choices(words, k=draw.randrange(1, 50))) for _ in range(60)]
    got = {r.doc_id: r for r in near_copies.near_groups(table(spark, texts)).collect()}
    bits = [near_copies.simhash((text or "").encode()) for text in texts]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == least and got[0].bits == 0
    kept = near_copies.drop_near_copies(table(spark, texts))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(set(least))


def test_unlike_texts_stay_under_null_and_repeated_ids(spark):
    draw = random.Random(8)
    one, two, three, four = (" ".join(draw.choices([f"w{i}" for i in range(400)], k=80)) for _ in range(4))
    documents = table(spark, [one, two, two, three, four, four, None], [None, None, None, 1, 1, 2, None])
    kept = near_copies.drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(None, one), (None, two), (1, three), (1, four), (None, None)])


def test_close_counts_never_miss_close_fingerprints():
    draw = np.random.default_rng(1)
    spread = lambda x: [(x >> 2 * i & 3).bit_count() for i in range(32)]
    for _ in range(200):
        one = int(draw.integers(0, 1 << 63))
        other = one
        for bit in draw.integers(0, 64, 4).tolist():
            other ^= 1 << bit
        assert sum(abs(a - b) for a, b in zip(spread(one), spread(other))) <= (one ^ other).bit_count()


def test_repeated_passages(spark, texts, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 900)
    size = 35
    split = [re.findall("[^\x20\x09-\x0d]+", text or "") for text in texts]
    seen = Counter(tuple(words[i:i + size]) for words in split for i in range(len(words) - size + 1))
    got = {r.doc_id: r for r in passages.without_repeats(table(spark, texts)).collect()}
    for i, words in enumerate(split):
        stays = [True] * len(words)
        for start in range(len(words) - size + 1):
            if seen[tuple(words[start:start + size])] > 1:
                stays[start:start + size] = [False] * size
        assert got[i].kept_text == " ".join(word for word, stay in zip(words, stays) if stay)
        assert (got[i].n_words, got[i].n_removed) == (len(words), stays.count(False))


def test_packing_holds_every_id_once(spark, texts):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(table(spark, texts), packing.tokenizer_file("word_bpe_49k.json"), pool_tokens=9_000).collect()
    ids = [Tokenizer.from_file(name).encode(text or "", add_special_tokens=False).ids + [1] for text in texts]
    found = {i: b"" for i in range(len(texts))}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(found[row.doc_id]) == 4 * row.start and row.doc_tokens == len(ids[row.doc_id])
        found[row.doc_id] += row.ids
    assert all(found[i] == np.array(ids[i], "<u4").tobytes() for i in found)
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[row.sequence_id] == row.offset
        filled[row.sequence_id] += row.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in filled.values())


def test_packing_remembers_only_recent_words(texts, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 50)
    monkeypatch.setattr(packing, "ENCODED_WORDS", 7)
    plain = Tokenizer.from_str(packing.tokenizer_file("word_bpe_49k.json"))
    words = packing.WordIds(Tokenizer.from_str(packing.tokenizer_file("word_bpe_49k.json")))
    # Made up: words of letters, digits and marks that hardly repeat.
    rare = [f"Word{i}, letters{chr(97 + i % 26) * (i % 9)}. été{i % 7}; x\u0301! {i}" for i in range(400)]
    for start in range(0, 400, 10):
        some = [*texts[:20], *rare[start:start + 10], None]
        expected = [np.array(plain.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in some]
        assert words.of_texts(pa.array(some)) == expected
        assert max(len(words.newer), len(words.older)) < 150


@pytest.mark.parametrize("total", [1, 2, 3, 16, 17, 1000])
def test_shuffle_is_a_permutation(total):
    assert sorted(sharding.shuffled(np.arange(total), total, 7)) == list(range(total))


def test_shards_are_even_and_reproducible(spark):
    rows = spark.range(1_003).selectExpr("id DIV 2 AS doc_id", "id % 5 AS size", "'old' AS shard")
    once, again = (sorted(sharding.shard_rows(rows.repartition(n), 10).collect()) for n in (1, 7))
    assert once == again
    slots = {}
    for row in once:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(slots) == 10 and all(sorted(s) == list(range(len(s))) and len(s) in (100, 101) for s in slots.values())


def test_pieces_round_trip_and_best_score(spark, texts):
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*texts, "▁ has its own sign", "  two  spaces ", "y" * 5_000]
    coded = table(spark, texts).select("doc_id", pieces.piece_ids(vocabulary, "text", spark).alias("ids"))
    back = {r.doc_id: r.text for r in coded.select("doc_id", pieces.piece_text(vocabulary, "ids").alias("text")).collect()}
    assert [back[i] for i in range(len(texts))] == [text or "" for text in texts]
    small = pieces.Vocabulary({"a": (0, -1.0), "b": (1, -1.0), "ab": (2, -1.5), "ba": (3, -0.6), "bab": (4, -2.4)}, list(range(5, 261)))
    scores = {number: score for number, score in small.pieces.values()}

    def best(text):
        return max((small.pieces[text[:n]][1] + best(text[n:]) for n in (1, 2, 3) if text[:n] in small.pieces and len(text) >= n), default=0.0)

    assert list(pieces.segment_short("abéb", small)) == list(pieces.segment("abéb", small)) == [2, 5 + 0xC3, 5 + 0xA9, 1]
    for text in ("abab", "babba", "bbabab", "abbabababbab"):
        assert sum(scores[i] for i in pieces.segment(text, small)) == pytest.approx(best(text))
        assert list(pieces.segment_short(text, small)) == list(pieces.segment(text, small))


def test_signatures(spark):
    found = signatures.Signatures(signatures.ANCHORS)
    text = "The boat left the harbour at dawn and the rowers sang of the sea until they saw an island."
    assert signatures.likeness(found.of(text), found.of(text.replace(" ", "\n"))) == 1.0
    assert 0.4 < signatures.likeness(found.of(text), found.of(text.replace("island", "storm"))) < 1.0
    assert signatures.likeness(np.arange(10), np.arange(7), at_least=0.8) == 0.0
    assert all(len(found.of(odd)) == 1 for odd in ("", " ", "word", "the"))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_sets_are_all_found(spark, texts, threshold):
    draw = random.Random(6)
    words = [f"{a}{b}" for a in "bcdfgklm" for b in ("oat", "ea", "ind", "ock")]
    base = [word for _ in range(25) for word in ("the", *draw.choices(words, k=2))]
    edited = [" ".join(base[:draw.randrange(3, 76)] + draw.choices(words, k=draw.randrange(4))) for _ in range(60)]
    rows = signatures.with_signatures(table(spark, texts[:70] + edited, [None, 1, 1, *range(3, 130)])).drop("text").cache()
    sets = {r.set_id: np.array(r.signatures) for r in rows.collect()}
    want = {frozenset((a, b)): signatures.likeness(sets[a], sets[b]) for a in sets for b in sets if a < b}
    got = signatures.similar_sets(rows, threshold).collect()
    assert len(got) > 20 and len({frozenset((r.set_id, r.other_id)) for r in got}) == len(got)
    assert {frozenset((r.set_id, r.other_id)): r.likeness for r in got} == {p: x for p, x in want.items() if x >= threshold}


def test_every_document_meets_the_next(spark, texts):
    rows = signatures.with_next(table(spark, texts).repartition(5)).mapInArrow(
        signatures.compare_neighbours(signatures.ANCHORS), "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double").collect()
    plain = [text or "" for text in texts]
    want = {i: text[:len(text) - len(text) // 2] + plain[(i + 1) % len(plain)][:len(text) // 2] for i, text in enumerate(plain)}
    assert {r.doc_id: r.edited_sha256 for r in rows} == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in want.items()}
    assert len(rows) == len(texts)


def test_toxicity_on_held_out_documents(spark, data_root):
    scored = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == kind] for kind in (1, 0))
    assert np.mean([t > c for t in toxic for c in clean]) > 0.9
    assert np.mean(np.array(clean) >= 0.5) < 0.03
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_rare_toxic_words_count_beside_many_ordinary_ones(spark):
    # Made-up words in place of insults and prose; the prose has over half a million different expressions.
    draw = random.Random(4)
    prose = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvw", k=9)) for _ in range(70_000))
    documents = table(spark, [prose] * 16 + ["zyxzy yzzyx"] * 8)
    labels = spark.createDataFrame([(i, int(i >= 16)) for i in range(24)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    scores = table(spark, ["zyxzy yzzyx", prose[:200]]).select("doc_id", toxicity.toxic_score(model, "text", spark).alias("p"))
    toxic, ordinary = (r.p for r in scores.orderBy("doc_id").collect())
    assert toxic > 0.5 > ordinary


def test_toxicity_without_labels(spark, texts):
    model = toxicity.fit_toxicity(table(spark, texts), spark.createDataFrame([], "doc_id long, toxic int"))
    scores = table(spark, texts).select(toxicity.toxic_score(model, "text", spark).alias("p")).collect()
    assert len(scores) == len(texts) and all(0 <= r.p < 0.5 for r in scores)


def test_empty_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact.exact_groups(none).count() == near_copies.near_groups(none).count() == 0
    assert passages.without_repeats(none).count() == sharding.shard_rows(none.select("doc_id")).count() == 0
    assert packing.pack_documents(none, packing.tokenizer_file("word_bpe_49k.json")).count() == 0
