"""Reports on how stories change, against check SQL and on small made-up rows."""

from __future__ import annotations

import pytest

from storylake.operators import trends as O
from storylake.plans import trends as P
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["story_history", "headline_terms", "list_survival", "weekly_digest"])
def test_matches_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(getattr(P, name)(spark, tables_dir), tables_dir, getattr(P, f"{name.upper()}_SQL")) > 0


def stories(spark, rows):
    return spark.createDataFrame(rows, "id long, run_date string, run_ts string, title string, url string, by string")


def test_a_state_that_returns_is_a_new_version(spark):
    # Made-up edits: null and '' differ, an absent date ends nothing, the later write of a date counts.
    rows = [(1, "2024-01-01", "a", "x", None, "u"), (1, "2024-01-02", "a", "x", "", "u"), (1, "2024-01-05", "a", "x", "", "u"),
            (1, "2024-01-06", "b", "x", None, "u"), (1, "2024-01-06", "a", "y", "", "u"), (None, "2024-01-01", "a", "x", "", "u")]
    got = [(r.version, r.url, r.valid_from, r.valid_to) for r in O.story_history(stories(spark, rows)).orderBy("version").collect()]
    assert got == [(1, None, "2024-01-01", "2024-01-02"), (2, "", "2024-01-02", "2024-01-06"), (3, None, "2024-01-06", None)]


def test_missing_week_and_missing_word_differ(spark):
    rows = [(1, "2024-01-01", "", "Été 2024, été!", "", ""), (2, "2024-01-07", "", "", "", ""), (2, "2024-01-08", "", "new ete", "", ""),
            (3, "2024-01-22", "", "new", "", "")]
    got = {(r.week, r.term): (r.stories, r.share, r.prev_share) for r in O.headline_terms(stories(spark, rows)).collect()}
    assert got == {("2024-01-01", "été"): (1, 0.5, None), ("2024-01-01", "2024"): (1, 0.5, None), ("2024-01-08", "new"): (1, 1.0, 0.0),
                   ("2024-01-08", "ete"): (1, 1.0, 0.0), ("2024-01-22", "new"): (1, 1.0, None)}


def test_survival_has_zeros_only_for_observed_dates(spark):
    rows = [(i, f"2024-01-0{d}", "", "", "", "") for i, d in [(1, 1), (1, 1), (1, 4), (2, 1), (3, 2), (None, 3)]]
    got = sorted(tuple(r) for r in O.list_survival(stories(spark, rows)).collect())
    assert got == [("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 1, 2, 0, 0.0), ("2024-01-01", 3, 2, 1, 0.5),
                   ("2024-01-02", 0, 1, 1, 1.0), ("2024-01-02", 2, 1, 0, 0.0)]
    assert O.list_survival(stories(spark, [])).count() == 0


def test_reposts_are_one_story_of_one_week(spark):
    # Made-up stories: 1 and 2 share a link, 2 and 3 a title; the best of the three is in the second week.
    columns = "id long, run_date string, score long, title string, url string, by string, descendants long"
    rows = [(1, "2024-01-01", 50, "a", "x", "u", 1), (2, "2024-01-08", 60, "b", "x", "u", 1), (3, "2024-01-09", 60, "b", "", "u", 1),
            (4, "2024-01-07", 5, "", None, None, None), (4, "2024-01-08", 5, "", "", "u", 2), (5, "2024-01-02", 5, "", "", "", 0),
            (6, "2024-01-02", None, "", "", "", 0), (None, "2024-01-02", 99, "", "", "", 0), (7, "2024-01-01", -3, None, "", "", 0)]
    digest = lambda k: [(r.week, r.position, r.id, r.score) for r in O.weekly_digest(
        spark.createDataFrame(rows, columns), k).orderBy("week", "position").collect()]
    assert digest(9) == [("2024-01-01", 1, 4, 5), ("2024-01-01", 2, 5, 5), ("2024-01-01", 3, 7, -3), ("2024-01-08", 1, 2, 60)]
    assert digest(1) == [("2024-01-01", 1, 4, 5), ("2024-01-08", 1, 2, 60)]
