"""Compare a Spark result with SQL run on DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import duckdb

TABLES = ["story_snapshots", "item_fetches", "rank_lists", "run_manifests", "lake_files", "catalog_partitions"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path) and re.search(rf"\b{t}\b", sql):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = duck(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
    return sum(want.values())
