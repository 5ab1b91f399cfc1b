"""Normalisation of fetched items into story rows: defaults, stripping, type filter and stamp."""

from __future__ import annotations

import json

from storylake.operators.ingest import normalize_stories, reject_items, top_ids
from storylake.schemas import STORY_COLUMNS

RUN_DATE = "2024-01-15"


def _records(spark, items):
    # Fetch records made up for the test: one per item, in the fetch-log shape.
    rows = []
    for i, item in enumerate(items):
        body = None if item is None else (item if isinstance(item, str) else json.dumps(item))
        rows.append((100 + i, 1, RUN_DATE, 1000 + i, 1, 200, None, body))
    return spark.createDataFrame(
        rows, "fetch_id long, run_id long, run_date string, item_id long, attempt int, http_status int, "
              "error string, body string")


# Bodies made up for the test, each for one rule.
ITEMS = {
    "complete": {"type": "story", "id": 7, "title": "\u2003Low tide\t", "url": "http://tide.harbour.example/low", "by": "rower",
                 "score": -2, "descendants": 5, "kids": [9, 8], "text": "\n<p> a  b </p> ", "time": 1_700_000_000},
    "bare": {"type": "story"},
    "nulls": {"type": "story", "id": None, "title": None, "url": None, "by": None, "score": None, "descendants": None,
              "kids": None, "text": None, "time": None},
    "other_type": {"type": "poll", "id": 3},
    "capital": {"type": "STORY", "id": 3},
    "text_score": {"type": "story", "score": "12"},
    "no_keys": "{}",
    "cut": '{"type": "story", "ti',
    "failed": None,
}
NAMES = list(ITEMS)


def test_normalize_stories(spark):
    result = normalize_stories(_records(spark, ITEMS.values()), "now")
    assert result.columns == ["fetch_id", *STORY_COLUMNS]
    rows = {NAMES[r["fetch_id"] - 100]: tuple(r)[1:] for r in result.collect()}
    assert rows == {
        "complete": (7, "Low tide", "http://tide.harbour.example/low", "harbour.example", "rower", -2, 5, 2, [9, 8], "<p> a  b </p>",
                     1_700_000_000, "story", RUN_DATE, "now"),
        "bare": (None, "", "", "", "", 0, 0, 0, [], "", None, "story", RUN_DATE, "now"),
        "nulls": (None, "", None, "", None, None, None, 0, [], "", None, "story", RUN_DATE, "now"),
    }


def test_rejects_are_all_other_records(spark):
    rejected = {NAMES[r["fetch_id"] - 100]: r["reason"] for r in reject_items(_records(spark, ITEMS.values())).collect()}
    assert rejected == {"other_type": "not_story", "capital": "not_story", "text_score": "bad_type", "no_keys": "empty",
                        "cut": "not_json", "failed": "fetch_error"}


def test_top_ids_keeps_rank_nulls_and_repeats(spark):
    lists = spark.createDataFrame(
        [(1, "d", [5, None, 5, 7]), (2, "d", None), (3, "d", [])], "run_id long, run_date string, ids array<bigint>")
    got = [(r["run_id"], r["rank"], r["item_id"]) for r in top_ids(lists, 3).orderBy("run_id", "rank").collect()]
    assert got == [(1, 1, 5), (1, 2, None), (1, 3, 5)]


def test_run_duplicate_ids_lists_every_position(spark):
    from storylake.operators.fetch_audit import run_duplicate_ids

    lists = spark.createDataFrame(
        [(1, "d", [5, None, 5, 7, 5, None]), (2, "d", [7, 8]), (3, "d", None)],
        "run_id long, run_date string, ids array<bigint>")
    got = [(r["run_id"], r["item_id"], r["times"], r["positions"]) for r in run_duplicate_ids(lists).collect()]
    assert got == [(1, 5, 3, [1, 3, 5])]
    assert run_duplicate_ids(lists, n=2).count() == 0
