"""Fetch-log and ingest jobs against their check SQL, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import pytest

from storylake.plans import ingest as I
from tests.compare import assert_same

CASES = [
    (I.top_ids, I.TOP_IDS_SQL),
    (I.fetch_items, I.FETCH_ITEMS_SQL),
    (I.parse_items, I.PARSE_ITEMS_SQL),
    (I.filter_stories, I.FILTER_STORIES_SQL),
    (I.normalize_stories, I.NORMALIZE_STORIES_SQL),
    (I.root_domain, I.ROOT_DOMAIN_SQL),
    (I.reject_items, I.REJECT_ITEMS_SQL),
    (I.fetch_failures, I.FETCH_FAILURES_SQL),
    (I.item_type_counts, I.ITEM_TYPE_COUNTS_SQL),
    (I.unknown_fields, I.UNKNOWN_FIELDS_SQL),
    (I.late_fetches, I.LATE_FETCHES_SQL),
    (I.rank_summary, I.RANK_SUMMARY_SQL),
    (I.run_yield, I.RUN_YIELD_SQL),
    (I.run_fetch_throughput, I.RUN_FETCH_THROUGHPUT_SQL),
    (I.reject_summary, I.REJECT_SUMMARY_SQL),
    (I.run_duplicate_ids, I.RUN_DUPLICATE_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    n = assert_same(job(spark, tables_dir), tables_dir, sql)
    if folder == "sf001" and job is not I.run_duplicate_ids:  # no list repeats an ID at this scale
        assert n > 0
