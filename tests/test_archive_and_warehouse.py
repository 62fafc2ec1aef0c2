"""The CSV archive round trip, the warehouse load rules and the constraint checks.
Text values are invented to exercise quoting and white space."""

import datetime as dt
import re
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rankwatch.operators.model import Warehouse
from rankwatch.operators.quality import ConstraintViolation, audit_warehouse, bad_values
from rankwatch.plans.loads import replay_archive, replace_fact_days
from rankwatch.schemas import CHANNELS_DDL, VIDEOS_DDL
from rankwatch.sources.archive import read_archive, read_ten_column_files, write_archive
from tests.builders import raw_hits

TRICKY = ['a, "b"\nc', "x\r\ny", " pad ", "", None, "NA", "back\\slash", "emoji 😀", "\\N", "\\\\N", "end\\", "tail\r"]


def scratch():
    return tempfile.mkdtemp(prefix="rankwatch-test-")


def test_archive_round_trip_keeps_text_exactly(spark):
    rows = [("2024-01-01", i + 1, f"v{i}", t, t, "1", "2", "3", "2024-01-01T00:00:00Z", "c", t) for i, t in enumerate(TRICKY)]
    hits = raw_hits(spark, rows)
    path = scratch() + "/archive"
    write_archive(hits, path)
    assert os.path.isdir(f"{path}/date_extract=2024-01-01")
    back = {r.pos: r for r in read_archive(spark, path).collect()}
    for i, t in enumerate(TRICKY):
        assert (back[i + 1].title, back[i + 1].description, back[i + 1].channel_title) == (t, t, t)


def test_rewriting_a_date_replaces_only_that_date(spark):
    path = scratch() + "/archive"
    day1 = raw_hits(spark, [("2024-01-01", 1, "a", "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c", "C")])
    day2 = raw_hits(spark, [("2024-01-02", 1, "b", "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c", "C")])
    write_archive(day1.unionByName(day2), path)
    again = raw_hits(spark, [("2024-01-02", 1, "z", "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c", "C")])
    write_archive(again, path)
    got = sorted((r.date_extract.isoformat(), r.video_id) for r in read_archive(spark, path).collect())
    assert got == [("2024-01-01", "a"), ("2024-01-02", "z")]


def test_ten_column_files_keep_file_order(spark):
    folder = scratch()
    for name, ids in (("search_extract_2024-01-01.csv", ["z", "a", "m"]), ("search_extract_2024-01-02.csv", ["q", "b"])):
        day = name[-14:-4]
        lines = ["date_extract,video_id,title,description,view_count,like_count,comment_count,time_published,channel_id,channel_title"]
        lines += [f'{day},{v},"t, {v}","multi\nline",1,2,3,2024-01-01T00:00:00Z,c,C' for v in ids]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    rows = read_ten_column_files(spark, folder, "kids", "RU").collect()
    got = sorted((r.date_extract.isoformat(), r.pos, r.video_id) for r in rows)
    assert got == [("2024-01-01", 1, "z"), ("2024-01-01", 2, "a"), ("2024-01-01", 3, "m"),
                   ("2024-01-02", 1, "q"), ("2024-01-02", 2, "b")]


def _warehouse(spark):
    return Warehouse(spark, scratch() + "/wh").create()


def test_replay_twice_changes_nothing_and_append_is_explicit(spark):
    wh = _warehouse(spark)
    hits = raw_hits(spark, [
        ("2024-01-01", 1, "a", "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c1", "C1"),
        ("2024-01-01", 2, "b", "t", "d", "2", "1", "1", "2024-01-01T00:00:00Z", "c2", "C2"),
    ])
    replay_archive(wh, hits)
    first = sorted(tuple(r) for r in wh.videos().collect())
    replay_archive(wh, hits)
    assert sorted(tuple(r) for r in wh.videos().collect()) == first
    assert sorted(tuple(r) for r in wh.channels().collect()) == [("c1", "C1"), ("c2", "C2")]
    replay_archive(wh, hits, mode="append")
    assert sorted(tuple(r) for r in wh.videos().collect()) == sorted(first + first)


def test_reloaded_day_without_rows_is_emptied(spark):
    wh = _warehouse(spark)
    replay_archive(wh, raw_hits(spark, [
        ("2024-01-01", 1, "a", "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c1", "C1"),
        ("2024-01-02", 1, "b", "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c1", "C1"),
    ]))
    keyless = raw_hits(spark, [("2024-01-02", 1, None, "t", None, None, None, None, "2024-01-01T00:00:00Z", "c1", "C1")])
    replace_fact_days(wh, keyless)
    assert [r.date_extract for r in wh.videos().collect()] == [dt.date(2024, 1, 1)]


def test_audit_counts_each_violation(spark):
    videos = spark.createDataFrame([
        ("q", "RU", 1, dt.date(2024, 1, 1), "v1", "t", "d", 1, 1, 1, None, "c1"),
        ("q", "RU", None, dt.date(2024, 1, 1), "v2", "t", "d", 1, 1, 1, None, "c1"),
        ("q", "RU", 3, dt.date(2024, 1, 1), None, "t", "d", 1, 1, 1, None, "c1"),
        ("q", "RU", 4, dt.date(2024, 1, 1), "v4", "t", "d", 1, 1, 1, None, "unknown"),
    ], VIDEOS_DDL)
    channels = spark.createDataFrame([("c1", "A"), ("c1", "B"), (None, "C")], CHANNELS_DDL)
    got = {r.check_name: r.violations for r in audit_warehouse(videos, channels).collect()}
    assert got == {"null_date_extract": 0, "null_video_id": 1, "null_channel_id": 0, "null_rank": 1,
                   "channel_key_repeats": 3, "missing_channel": 1}


def test_load_refuses_to_write_on_violation(spark):
    wh = _warehouse(spark)
    staged = spark.createDataFrame(
        [("q", "RU", 1, None, dt.date(2024, 1, 1), "v", "t", "d", 1, 1, 1, None, "c1", "C")],
        "query STRING, region STRING, pos INT, rank INT, date_extract DATE, video_id STRING, title STRING, "
        "description STRING, view_count BIGINT, like_count INT, comment_count INT, time_published TIMESTAMP_NTZ, "
        "channel_id STRING, channel_title STRING",
    )
    with pytest.raises(ConstraintViolation):
        wh.load_staged(staged, [dt.date(2024, 1, 1)])
    assert wh.videos().count() == 0 and wh.channels().count() == 0


def test_bad_values_are_found(spark):
    hits = raw_hits(spark, [
        ("2024-01-01", 1, "a", "t", "d", "12.0", "2147483648", "-1", "2024-01-01T00:00:00Z", "c", "C"),
        ("2024-01-01", 2, "b", "t", "d", "1,000", "5", None, "2024-01-01 00:00:00", "c", "C"),
        ("2024-01-01", 3, "c", "t", "d", "99999999999999999999", "0.0", "7", "2024-01-01T00:00:00.5+03:00", "c", "C"),
    ])
    got = sorted((r.pos, r.column_name) for r in bad_values(hits).collect())
    assert got == [(1, "comment_count"), (1, "like_count"), (2, "time_published"), (2, "view_count"), (3, "view_count")]


def test_inserting_new_channels_twice_adds_nothing(spark):
    wh = _warehouse(spark)
    hits = raw_hits(spark, [
        ("2024-01-01", 1, "a", "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c1", "First"),
        ("2024-01-02", 1, "b", "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c1", "Later"),
    ])
    from rankwatch.operators.clean import clean_rank

    assert [tuple(r) for r in wh.insert_new_channels(clean_rank(hits)).collect()] == [("c1", "First")]
    assert wh.insert_new_channels(clean_rank(hits)).count() == 0
    assert [tuple(r) for r in wh.channels().collect()] == [("c1", "First")]


def test_title_history_merge_equals_full_history(spark, mid_dir):
    from rankwatch.plans.channels import channel_title_versions, merge_title_history
    from rankwatch.session import ensure_worker_imports
    from rankwatch.sources.tables import Tables

    ensure_worker_imports(spark)
    raw = Tables(spark, mid_dir).raw_hits
    dates = sorted(r[0] for r in raw.select("date_extract").distinct().collect())
    cut = dates[len(dates) // 2]
    first = channel_title_versions(raw.where(F.col("date_extract") <= cut))
    merged = merge_title_history(first, raw, raw.where(F.col("date_extract") > cut))
    full = channel_title_versions(raw)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in full.collect())
    again = merge_title_history(merged, raw, raw.where(F.col("date_extract") > cut))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in full.collect())


def test_reports_on_stored_fingerprints_match_and_skip_text(spark, odd_dir):
    from rankwatch.plans.snapshots import top_channel_popularity
    from rankwatch.sources.tables import Tables

    t = Tables(spark, odd_dir)
    wh = Warehouse(spark, scratch() + "/wh").seed(t.channels, t.videos)
    stored = top_channel_popularity(wh.fact_view(), wh.channels())
    direct = top_channel_popularity(t.videos, t.channels)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in direct.collect())
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "description" not in "".join(re.findall(r"ReadSchema: struct<(.*?)>", plan))
