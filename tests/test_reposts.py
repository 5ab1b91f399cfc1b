"""Repost groups: against a brute-force union-find on built rows, and against check SQL."""

from __future__ import annotations

from storylake.operators.reposts import repost_groups
from storylake.plans import reports as R
from tests.compare import assert_same


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for i, url, title in rows:
        if i is None:
            continue
        find(i)
        for key in (("url", url), ("title", title)):
            if key[1]:
                if key in first:
                    a, b = find(first[key]), find(i)
                    parent[max(a, b)] = min(a, b)
                else:
                    first[key] = i
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return {(i, min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_chain_and_odd_rows(spark):
    rows = [
        (1, "https://a", "A"), (2, "https://a", "B"), (3, "", "B"), (4, None, "C"), (5, "https://c", "C"),
        (6, "https://z", ""), (7, "", ""), (None, "https://a", "Z"), (8, "https://d", "E"), (9, "https://e", "E"),
        (10, "https://e", "F"), (11, "https://f", "F"), (12, "https://f", "G"), (13, "https://g", "G"), (8, "https://d", "E"),
        (14, "B", "x"),
    ]
    df = spark.createDataFrame(rows, "id long, url string, title string")
    got = {tuple(r) for r in repost_groups(df).collect()}
    assert got == _union_find(rows)
    assert (13, 8, 6) in got and (14, 0, 0) not in got


def test_matches_sql(spark, sf001):
    assert assert_same(R.repost_groups(spark, sf001), sf001, R.REPOST_GROUPS_SQL) > 0
