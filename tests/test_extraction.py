"""Page chains, item positions and lookups (inputs invented for the tests)."""

import pytest
from pyspark.errors import PySparkException

from rankwatch.operators.extract import extract_hits, used_pages
from rankwatch.plans.loads import missing_lookups, raw_extract_rows
from tests.builders import item, lookup, lookups, page, pages


def test_chain_stops_at_first_page_without_token(spark):
    p = pages(spark, [
        page(1, 1, [item("a")]), page(2, 2, [item("b")], token=None), page(3, 3, [item("c")]),
    ])
    assert sorted(r.page_no for r in used_pages(p).collect()) == [1, 2]


def test_chain_stops_before_a_missing_page(spark):
    p = pages(spark, [page(1, 1, [item("a")]), page(3, 3, [item("c")], token=None)])
    assert [r.page_no for r in used_pages(p).collect()] == [1]


def test_page_cap(spark):
    p = pages(spark, [page(i, i, [item(f"v{i}")]) for i in range(1, 8)])
    assert sorted(r.page_no for r in used_pages(p, max_pages=5).collect()) == [1, 2, 3, 4, 5]


def test_positions_stay_contiguous_over_short_and_empty_pages(spark):
    p = pages(spark, [
        page(1, 1, [item("a"), item("b")]), page(2, 2, []), page(3, 3, [item("c")]),
        page(4, 4, [item("d"), item("e")], token=None),
    ])
    hits = extract_hits(p, lookups(spark, []))
    assert [(r.pos, r.video_id) for r in hits.orderBy("pos").collect()] == [
        (1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")
    ]


def test_page_copies_count_once(spark):
    p = pages(spark, [
        page(1, 1, [item("a")]), page(9, 1, [item("a")], landed="2024-03-03T09:00:00"),
        page(2, 2, [item("b")], token=None),
    ])
    hits = extract_hits(p, lookups(spark, []))
    assert [(r.pos, r.video_id) for r in hits.orderBy("pos").collect()] == [(1, "a"), (2, "b")]


def test_details_come_from_the_earliest_lookup(spark):
    p = pages(spark, [page(1, 1, [item("a"), item(None), item("")], token=None)])
    d = lookups(spark, [
        lookup(1, "a", "snippet", 5, description="late"),
        lookup(2, "a", "snippet", 2, description="early"),
        lookup(3, "a", "statistics", 9, views="10", likes=None, comments="1"),
        lookup(4, "a", "statistics", 3, views="7", likes="1", comments=None),
        lookup(5, "", "statistics", 1, views="99", likes="9", comments="9"),
    ])
    rows = {r.pos: r for r in extract_hits(p, d).collect()}
    assert (rows[1].description, rows[1].view_count, rows[1].like_count, rows[1].comment_count) == ("early", "7", "1", None)
    assert rows[2].video_id is None and rows[2].description is None and rows[2].view_count is None
    assert rows[3].video_id == "" and rows[3].view_count is None


def test_empty_lookup_gives_null_details_and_is_reported(spark):
    p = pages(spark, [page(1, 1, [item("a"), item("b")], token=None)])
    d = lookups(spark, [
        lookup(1, "a", "snippet", 1, empty=True), lookup(2, "a", "statistics", 2, empty=True),
        lookup(3, "b", "snippet", 3, description="x"),
    ])
    rows = {r.pos: r for r in extract_hits(p, d).collect()}
    assert rows[1].description is None and rows[1].view_count is None
    missing = {(r.video_id, r.has_snippet, r.has_statistics) for r in missing_lookups(p, d).collect()}
    assert missing == {("a", False, False), ("b", True, False)}


def test_raw_extract_keeps_everything_and_fails_on_overflow(spark):
    p = pages(spark, [page(1, 1, [item("a"), item(None), item("a")], token=None)])
    d = lookups(spark, [lookup(1, "a", "statistics", 1, views="5", likes="1", comments="0")])
    rows = raw_extract_rows(p, d).orderBy("rank").collect()
    assert [(r.rank, r.video_id, r.view_count) for r in rows] == [(1, "a", 5), (2, None, None), (3, "a", 5)]
    bad = lookups(spark, [lookup(1, "a", "statistics", 1, views="5", likes="3000000000", comments="0")])
    with pytest.raises(PySparkException):
        raw_extract_rows(p, bad).collect()
