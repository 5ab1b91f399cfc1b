"""The command-line runner resolves jobs by name and writes their result."""

from __future__ import annotations

import os

import pytest

from storylake.__main__ import main, resolve
from storylake.plans import reports


def test_resolve_names_a_plan_job():
    assert resolve("reports.top_stories") is reports.top_stories
    with pytest.raises(SystemExit):
        resolve("reports.no_such_job")
    with pytest.raises(SystemExit):
        resolve("top_stories")


def test_main_writes_result(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    main(["reports.quality_audit", sf001, "--out", out])
    assert spark.read.parquet(out).count() == reports.quality_audit(spark, sf001).count()
