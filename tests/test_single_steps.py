"""Single steps of the load against DuckDB over the same tables."""

import pytest

from rankwatch.jobs import all_jobs
from rankwatch.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

JOBS = all_jobs()


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


def test_search_pages_are_read_whole(spark, mid_dir, con):
    found = JOBS["scan_search_pages"](spark, mid_dir).selectExpr(
        "page_id", "query", "landed_at", "response.nextPageToken AS token", "size(response.items) AS items", "get(response.items, 0).snippet.title AS title"
    )
    assert_same(found, con, """
        SELECT page_id, query, landed_at, response.nextPageToken AS token, len(response.items)::INT AS items, response.items[1].snippet.title AS title
        FROM search_pages""")


def test_earliest_lookups_are_scanned(spark, mid_dir, con):
    found = JOBS["scan_video_details"](spark, mid_dir).selectExpr(
        "date_extract", "video_id", "part", "fetch_seq", "lookup_id", "size(items) AS items", "get(items, 0).statistics.viewCount AS views"
    )
    assert_same(found, con, """
        SELECT date_extract, video_id, part, fetch_seq, lookup_id, len(response.items)::INT AS items, response.items[1].statistics.viewCount AS views
        FROM video_details QUALIFY row_number() OVER (PARTITION BY date_extract, video_id, part ORDER BY fetch_seq) = 1""")


def test_staging_holds_the_cleaned_hits(spark, mid_dir, con):
    assert_same(JOBS["load_staging"](spark, mid_dir), con, reference_sql("clean_rank_hits"))


def test_preview_shows_the_first_hits(spark, mid_dir, con):
    found = JOBS["preview_head"](spark, mid_dir)
    first = "SELECT * FROM raw_hits ORDER BY query, region, date_extract, pos LIMIT 5"
    assert rows_of_spark(found, found.columns) == rows_of_duck(con, first, found.columns)
