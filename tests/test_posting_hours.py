"""Stories by time of submission, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from storylake.operators.profiles import posting_hours


def test_each_story_counts_once_at_its_first_time(spark):
    at = lambda day, hour: int(dt.datetime(2024, 1, day, hour, 59, tzinfo=dt.timezone.utc).timestamp())
    rows = [(1, at(1, 0), 200), (1, at(2, 5), 201), (2, at(8, 0), 200), (3, at(7, 23), None), (4, None, 900), (None, at(1, 0), 900),
            (5, -1, 7)]
    got = sorted(tuple(r) for r in posting_hours(spark.createDataFrame(rows, "id long, time long, score long")).collect())
    # 1 January 2024 was a Monday; one second before Unix time began it was Wednesday.
    assert got == [(1, 0, 2, 200.5, 1, 0.5), (3, 23, 1, 7.0, 0, 0.0), (7, 23, 1, None, 0, 0.0)]
