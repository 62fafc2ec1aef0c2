"""Cleaning and ranking, on the nine-row golden example and on edge cases."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rankwatch.operators.clean import clean_rank
from rankwatch.operators.model import new_channels
from rankwatch.plans.snapshots import top_channel_popularity
from rankwatch.plans.trends import rank_day_over_day
from rankwatch.plans.snapshots import video_age_at_extract
from rankwatch.schemas import CHANNELS_DDL, STAGING_COLS
from tests.builders import raw_hits

# Made-up raw hits: quoted multi-line text, a playlist hit, "NA" and empty text,
# a repeated video, a hit without channel, a renamed channel and a view count
# beyond 32 bits.
GOLDEN = [
    ("2023-05-21", 1, "v1", "Серия 1", 'a, "b"\nc', "3000000000", "10", "1", "2023-05-01T10:00:00Z", "c1", "Alpha"),
    ("2023-05-21", 2, None, "A playlist", None, None, None, None, "2022-01-01T00:00:00Z", "c9", "Lists"),
    ("2023-05-21", 3, "v2", "NA", "", "50", None, None, "2020-01-01T00:00:00Z", "c2", "Beta"),
    ("2023-05-21", 4, "v1", "Repeat", "x", "3000000007", "11", "1", "2023-05-01T10:00:00Z", "c1", "Alpha"),
    ("2023-05-21", 5, "v3", "No channel", "x", "7", "1", "1", "2023-05-20T23:59:59Z", None, None),
    ("2023-05-21", 6, "v3", "Third", " pad ", None, "2", "0", "2023-05-20T23:59:59Z", "c1", "Alpha TV"),
    ("2023-05-22", 1, "v2", "NA", "", "80", "3", None, "2020-01-01T00:00:00Z", "c2", "Beta Renamed"),
    ("2023-05-22", 2, "v4", "New", "x", "5", "0", "0", "2023-05-22T06:00:00Z", "c3", "Gamma"),
    ("2023-05-22", 3, "v1", "Серия 1", "x", "3000000100", "12", "1", "2023-05-01T10:00:00Z", "c1", "Alpha"),
]

EXPECTED = [
    ("2023-05-21", 1, "v1", 3000000000, 10, 1, "c1", 20, None),
    ("2023-05-21", 2, "v2", 50, 0, 0, "c2", 1236, None),
    ("2023-05-21", 3, "v3", 0, 2, 0, "c1", 1, None),
    ("2023-05-22", 1, "v2", 80, 3, 0, "c2", 1237, 1),
    ("2023-05-22", 2, "v4", 5, 0, 0, "c3", 0, None),
    ("2023-05-22", 3, "v1", 3000000100, 12, 1, "c1", 21, -2),
]


@pytest.fixture
def golden(spark):
    return raw_hits(spark, GOLDEN)


def test_golden_fact_rows(spark, golden):
    staged = clean_rank(golden)
    assert tuple(staged.columns) == STAGING_COLS
    facts = staged.drop("pos", "channel_title")
    ages = {(r.date_extract, r.video_id): r.age_days for r in video_age_at_extract(facts).collect()}
    gains = {(r.date_extract, r.video_id): r.rank_gain for r in rank_day_over_day(facts).collect()}
    got = sorted(
        (r.date_extract.isoformat(), r.rank, r.video_id, r.view_count, r.like_count, r.comment_count,
         r.channel_id, ages[(r.date_extract, r.video_id)], gains[(r.date_extract, r.video_id)])
        for r in facts.collect()
    )
    assert got == EXPECTED


def test_golden_text_is_unchanged(golden):
    first = clean_rank(golden).where("rank = 1 AND date_extract = '2023-05-21'").first()
    assert first.description == 'a, "b"\nc'
    assert first.time_published == dt.datetime(2023, 5, 1, 10, 0)


def test_golden_channels(spark, golden):
    empty = spark.createDataFrame([], CHANNELS_DDL)
    got = sorted(tuple(r) for r in new_channels(clean_rank(golden), empty).collect())
    assert got == [("c1", "Alpha"), ("c2", "Beta"), ("c3", "Gamma")]


def test_golden_top_channels(spark, golden):
    facts = clean_rank(golden).drop("pos", "channel_title")
    empty = spark.createDataFrame([], CHANNELS_DDL)
    rows = top_channel_popularity(facts, empty).where("date_extract = '2023-05-21'").collect()
    assert [(r.channel_id, r.best_rank, r.videos, r.total_views) for r in rows] == [
        ("c1", 1, 2, 3000000000), ("c2", 2, 1, 50)
    ]


def test_known_channels_are_never_retitled(spark, golden):
    known = spark.createDataFrame([("c1", "Old title")], CHANNELS_DDL)
    got = sorted(tuple(r) for r in new_channels(clean_rank(golden), known).collect())
    assert got == [("c2", "Beta"), ("c3", "Gamma")]


def test_empty_video_id_survives_with_zero_counts(spark):
    hits = raw_hits(spark, [("2024-01-01", 1, "", "t", None, None, None, None, "2024-01-01T00:00:00Z", "c1", "C")])
    row = clean_rank(hits).first()
    assert (row.video_id, row.rank, row.view_count, row.like_count, row.comment_count) == ("", 1, 0, 0, 0)


def test_counts_ending_in_point_zero_load(spark):
    hits = raw_hits(spark, [("2024-01-01", 1, "v", "t", "d", "12.0", "3.0", "0", "2024-01-01T00:00:00Z", "c1", "C")])
    row = clean_rank(hits).first()
    assert (row.view_count, row.like_count, row.comment_count) == (12, 3, 0)


def test_like_count_beyond_32_bits_fails(spark):
    hits = raw_hits(spark, [("2024-01-01", 1, "v", "t", "d", "1", "3000000000", "0", "2024-01-01T00:00:00Z", "c1", "C")])
    with pytest.raises(PySparkException):
        clean_rank(hits).collect()


def test_offset_publish_time_keeps_wall_clock_in_any_session_zone(spark):
    hits = raw_hits(spark, [("2024-01-01", 1, "v", "t", "d", "1", "1", "0", "2024-01-01T10:30:00.250+03:00", "c1", "C")])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = clean_rank(hits).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.time_published == dt.datetime(2024, 1, 1, 10, 30, 0, 250000)


def test_same_video_in_two_searches_is_kept_in_both(spark):
    a = raw_hits(spark, [("2024-01-01", 1, "v", "t", "d", "1", "1", "0", "2024-01-01T00:00:00Z", "c1", "C")], query="a")
    b = raw_hits(spark, [("2024-01-01", 7, "v", "t", "d", "1", "1", "0", "2024-01-01T00:00:00Z", "c1", "C")], query="b")
    got = sorted((r.query, r.rank) for r in clean_rank(a.unionByName(b)).collect())
    assert got == [("a", 1), ("b", 1)]


def test_ranks_do_not_depend_on_partitioning(spark, odd_dir):
    from rankwatch.sources.tables import Tables

    raw = Tables(spark, odd_dir).raw_hits
    cols = ["query", "region", "date_extract", "rank", "pos", "video_id"]
    one = {tuple(r) for r in clean_rank(raw.repartition(1)).select(*cols).collect()}
    many = {tuple(r) for r in clean_rank(raw.repartition(13, F.rand(7))).select(*cols).collect()}
    assert one == many


def test_overflow_fails_even_without_ansi_mode(spark):
    hits = raw_hits(spark, [("2024-01-01", 1, "v", "t", "d", "1", "3000000000", "0", "2024-01-01T00:00:00Z", "c1", "C")])
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            clean_rank(hits).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
