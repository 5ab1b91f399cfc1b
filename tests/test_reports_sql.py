"""Every report job against its check SQL, on the sf0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from storylake.plans import reports as R
from tests.compare import assert_same

CASES = [
    (R.top_stories, R.TOP_STORIES_SQL),
    (R.top_headlines, R.TOP_HEADLINES_SQL),
    (R.daily_summary, R.DAILY_SUMMARY_SQL),
    (R.top_domains, R.TOP_DOMAINS_SQL),
    (R.self_posts, R.SELF_POSTS_SQL),
    (R.prolific_authors, R.PROLIFIC_AUTHORS_SQL),
    (R.consistent_authors, R.CONSISTENT_AUTHORS_SQL),
    (R.score_per_comment, R.SCORE_PER_COMMENT_SQL),
    (R.reply_structure, R.REPLY_STRUCTURE_SQL),
    (R.score_buckets, R.SCORE_BUCKETS_SQL),
    (R.daily_top_story, R.DAILY_TOP_STORY_SQL),
    (R.author_summary, R.AUTHOR_SUMMARY_SQL),
    (R.story_lifecycle, R.STORY_LIFECYCLE_SQL),
    (R.score_changes, R.SCORE_CHANGES_SQL),
    (R.domain_daily_counts, R.DOMAIN_DAILY_COUNTS_SQL),
    (R.top_stories_per_day, R.TOP_STORIES_PER_DAY_SQL),
    (R.same_day_duplicates, R.SAME_DAY_DUPLICATES_SQL),
    (R.reply_edges, R.REPLY_EDGES_SQL),
    (R.dedupe_snapshots, R.DEDUPE_SNAPSHOTS_SQL),
    (R.lake_rule_violations, R.LAKE_RULE_VIOLATIONS_SQL),
    (R.rank_movement, R.RANK_MOVEMENT_SQL),
    (R.author_domains, R.AUTHOR_DOMAINS_SQL),
    (R.story_reappearances, R.STORY_REAPPEARANCES_SQL),
    (R.domain_first_seen, R.DOMAIN_FIRST_SEEN_SQL),
    (R.domain_share_trend, R.DOMAIN_SHARE_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    n = assert_same(job(spark, tables_dir), tables_dir, sql)
    if folder == "sf001":
        assert n > 0
