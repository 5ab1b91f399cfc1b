"""Report semantics on small built tables: thresholds, bands, week bounds, ties and repeats."""

from __future__ import annotations

import datetime as dt

import pytest

from storylake.operators import reports as R

_DDL = ("id long, title string, url string, domain string, by string, score long, descendants long, "
        "kids_count long, kids array<bigint>, text string, time long, type string, run_date string, run_ts string, "
        "year string, month string, day string")


def _row(i, score=10, descendants=5, url="https://a.example.com/x", domain="example.com", by="alice",
         run_date="2024-01-15", kids_count=0, title=None):
    y, m, d = run_date.split("-")
    return (i, title or f"t{i}", url, domain, by, score, descendants, kids_count, [], "", 1, "story", run_date, "ts",
            y, m, d)


@pytest.fixture()
def make(spark):
    return lambda rows: spark.createDataFrame(rows, _DDL)


def test_thresholds_are_strict(make):
    df = make([_row(1, score=100, url=""), _row(2, score=101, url=None), _row(3, score=None, url="")])
    assert [r["id"] for r in R.self_posts(df).collect()] == [2]
    df = make([_row(1, score=50, by="a"), _row(2, score=51, by="b"), _row(3, score=51, by="")])
    assert [r["author"] for r in R.prolific_authors(df).collect()] == ["b"]
    df = make([_row(1, score=201, descendants=200), _row(2, score=200, descendants=1), _row(3, score=900, descendants=0)])
    got = R.score_per_comment(df).collect()
    assert [(r["id"], r["score_per_comment"]) for r in got] == [(1, 1.01)]
    df = make([_row(1, descendants=50, kids_count=9), _row(2, descendants=51, kids_count=60)])
    got = R.reply_structure(df).collect()
    assert [(r["id"], r["nested_comments"]) for r in got] == [(2, -9)]


def test_consistent_authors_need_more_than_min_days(make):
    dates = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    rows = [_row(i, by="three", run_date=d) for i, d in enumerate(dates[:3])]
    rows += [_row(10 + i, by="four", run_date=d) for i, d in enumerate(dates)]
    rows += [_row(20, by="four", run_date=dates[0])]
    got = R.consistent_authors(make(rows)).collect()
    assert [(r["author"], r["days_active"], r["total_stories"]) for r in got] == [("four", 4, 5)]


def test_score_bands_edges_and_order(make):
    scores = [-1, 49, 50, 999, 1000, None]
    got = R.score_buckets(make([_row(i, score=s) for i, s in enumerate(scores)])).collect()
    assert [(r["score_bucket"], r["story_count"]) for r in got] == [("0-49", 2), ("50-99", 1), ("500-999", 1),
                                                                    ("1000+", 2)]


def test_domain_velocity_week_bounds(make):
    as_of = dt.date(2024, 1, 30)
    back = lambda n: (as_of - dt.timedelta(days=n)).isoformat()
    rows = [_row(i, run_date=back(n)) for i, n in enumerate([7, 7, 7, 8, 14, 15, 0])]
    rows += [_row(100 + i, domain="late.com", run_date="2024-02-10") for i in range(3)]
    rows += [_row(200 + i, domain="old.com", run_date=back(10)) for i in range(5)]
    got = {r["domain"]: r for r in R.domain_velocity(make(rows), as_of=as_of.isoformat()).collect()}
    assert set(got) == {"example.com", "late.com"}
    e = got["example.com"]
    assert (e["stories_this_week"], e["stories_last_week"], e["week_delta"]) == (4, 2, 2)
    assert got["late.com"]["stories_last_week"] == 0


def test_daily_top_story_ties_take_lowest_id_and_null_dates(make):
    rows = [_row(9, score=50, title="nine", by="x"), _row(4, score=50, title="four", by="y"),
            _row(None, score=50, title="none"), _row(1, score=10, title="one"),
            _row(2, score=None, run_date="2024-01-16")]
    got = {r["run_date"]: r for r in R.daily_top_story(make(rows)).collect()}
    assert (got["2024-01-15"]["top_story"], got["2024-01-15"]["top_author"], got["2024-01-15"]["top_score"]) == (
        "four", "y", 50)
    assert got["2024-01-16"]["top_story"] is None and got["2024-01-16"]["top_score"] is None


def test_repeated_stories_need_two_dates(make):
    rows = [_row(1), _row(1), _row(2, run_date="2024-01-15"), _row(2, score=99, run_date="2024-01-17"),
            _row(None, run_date="2024-01-01"), _row(None, run_date="2024-01-02")]
    got = [(r["id"], r["run_dates"], r["first_seen"], r["last_seen"], r["max_score"])
           for r in R.repeated_stories(make(rows)).collect()]
    assert got == [(2, 2, "2024-01-15", "2024-01-17", 99), (None, 2, "2024-01-01", "2024-01-02", 10)]


def test_top_stories_reads_partition_values_and_breaks_ties_by_id(make):
    rows = [_row(5, score=7), _row(3, score=7), _row(8, score=None), _row(1, score=9, run_date="2024-01-16")]
    got = [r["id"] for r in R.top_stories(make(rows), date="2024-01-15", k=2).collect()]
    assert got == [3, 5]
