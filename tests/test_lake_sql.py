"""Lake round-trip jobs against their check SQL."""

from __future__ import annotations

import pytest

from storylake.plans import lake as L
from tests.compare import assert_same

CASES = [
    (L.write_lake, L.WRITE_LAKE_SQL),
    (L.read_lake, L.READ_LAKE_SQL),
    (L.replace_day, L.REPLACE_DAY_SQL),
    (L.register_table, L.REGISTER_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lake_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    n = assert_same(job(spark, tables_dir), tables_dir, sql)
    if folder == "sf001":
        assert n > 0
