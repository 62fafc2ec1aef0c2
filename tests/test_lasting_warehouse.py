"""Loads of chosen days into one warehouse, and reports that late input changes."""

import datetime as dt
import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from rankwatch.plans.channels import channel_title_versions, merge_title_history
from rankwatch.plans.loads import load_days, replay_days
from rankwatch.plans.models import attribute_importance_by_day
from rankwatch.session import ensure_worker_imports
from rankwatch.sources.archive import read_archive, read_ten_column_files, write_archive, write_ten_column_files
from rankwatch.sources.database import URL_SETTING, target_url
from rankwatch.sources.tables import Tables
from rankwatch.streaming.monitors import lookup_sessions_of
from tests.builders import item, lookup, lookups, page, pages, raw_hits


def _files(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/part-*", recursive=True)}


def test_daily_runs_build_one_warehouse_and_touch_only_their_day(spark, tmp_path):
    tables, warehouse = str(tmp_path / "tables"), str(tmp_path / "warehouse")
    pages(spark, [
        page(1, 1, [item("a"), item("b")], token=None, date="2024-03-01"),
        page(2, 1, [item("a", channel_id="c2")], token=None, date="2024-03-02"),
    ]).write.parquet(f"{tables}/search_pages.parquet")
    lookups(spark, [
        lookup(1, "a", "snippet", 1, description="d"), lookup(2, "a", "statistics", 2, views="5"),
    ]).write.parquet(f"{tables}/video_details.parquet")

    first = load_days(spark, tables, warehouse, "2024-03-01", "2024-03-01")
    assert first.facts.count() == 2
    assert [r.video_id for r in first.missing_lookups.collect()] == ["b"]
    before = _files(f"{warehouse}/videos/date_extract=2024-03-01")
    second = load_days(spark, tables, warehouse, "2024-03-02")
    assert second.facts.count() == 1
    assert _files(f"{warehouse}/videos/date_extract=2024-03-01") == before
    assert spark.read.parquet(f"{warehouse}/videos").count() == 3
    assert {r.channel_id for r in spark.read.parquet(f"{warehouse}/channels").collect()} == {"c1", "c2"}
    report = spark.read.parquet(f"{warehouse}/missing_lookups")
    assert sorted((str(r.date_extract), r.video_id) for r in report.collect()) == [("2024-03-01", "b"), ("2024-03-02", "a")]

    assert replay_days(spark, warehouse, "2024-03-01", "2024-03-01").dates == [dt.date(2024, 3, 1)]
    assert spark.read.parquet(f"{warehouse}/videos").count() == 3


def test_archive_divides_large_dates_and_keeps_snapshots_whole(spark, mid_dir, tmp_path):
    raw = Tables(spark, mid_dir).raw_hits
    folders = lambda name: {f: glob.glob(f"{f}/part-*.csv") for f in glob.glob(f"{tmp_path}/{name}/date_extract=*")}
    write_archive(raw, str(tmp_path / "small"))
    assert folders("small") and all(len(files) <= 2 for files in folders("small").values())
    # One day with many searches, written with a small target size per task.
    searches = spark.range(200).select(F.concat(F.lit("search "), "id").alias("query"))
    day = raw.where(F.col("date_extract") == raw.agg(F.max("date_extract")).first()[0]).drop("query").crossJoin(searches)
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    for setting in sizes:
        spark.conf.set(setting, "32k")
    try:
        write_archive(day, str(tmp_path / "large"))
    finally:
        for setting in sizes:
            spark.conf.unset(setting)
    (files,) = folders("large").values()
    assert len(files) > 3
    written = read_archive(spark, str(tmp_path / "large")).withColumn("file", F.input_file_name()).groupBy("query", "region").agg(F.count_distinct("file").alias("files"))
    assert written.where("files > 1").isEmpty()


def test_ten_column_files_keep_search_order_and_are_read_by_choice(spark, mid_dir, tmp_path):
    raw, path = Tables(spark, mid_dir).raw_hits, str(tmp_path / "ten")
    write_ten_column_files(raw, path)
    back = read_ten_column_files(spark, path)
    columns = ["query", "region", "date_extract", "pos", "video_id", "title", "channel_title"]
    blank = {c: F.when(F.col(c) != "", F.col(c)) for c in ("video_id", "title", "channel_title")}
    places = raw.withColumn("pos", F.row_number().over(Window.partitionBy("query", "region", "date_extract").orderBy("pos")))
    assert back.select(columns).exceptAll(places.withColumns(blank).select(columns)).isEmpty() and back.count() == raw.count()

    first = raw.orderBy("date_extract").first()
    search = (first["query"], first["region"])
    chosen = read_ten_column_files(spark, path, dates=[first["date_extract"]], searches=[search])
    assert {tuple(r) for r in chosen.select("query", "region", "date_extract").distinct().collect()} == {(*search, first["date_extract"])}
    assert len(chosen.inputFiles()) == 1 or "PartitionFilters: [" in chosen._jdf.queryExecution().executedPlan().toString()


def test_late_day_splits_an_older_title_version(spark):
    ensure_worker_imports(spark)
    row = lambda day, title: (day, 1, "v", "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c1", title)
    early = raw_hits(spark, [row("2024-03-01", "A"), row("2024-03-03", "A")])
    late = raw_hits(spark, [row("2024-03-02", "B")])
    merged = merge_title_history(channel_title_versions(early), early.unionByName(late), late)
    assert [r.channel_title for r in merged.orderBy("valid_from").collect()] == ["A", "B", "A"]


def test_lookup_sessions_break_only_at_gaps_over_ten_minutes(spark):
    times = ["09:01:00", "09:11:00", "09:19:59", "09:30:00", "09:30:01"]
    rows = [lookup(i, f"v{i % 2}", "snippet", i, fetched=f"2024-03-02T{t}", empty=i == 4) for i, t in enumerate(times)]
    got = lookup_sessions_of(lookups(spark, rows)).orderBy("session_start").collect()
    assert [(r.lookups, r.videos, r.empty) for r in got] == [(3, 2, 0), (2, 2, 1)]
    assert (got[0].session_end - got[0].session_start).seconds == 18 * 60 + 59


def test_leader_changed_marks_days_with_a_new_leading_attribute(spark, mid_dir):
    rows = attribute_importance_by_day(Tables(spark, mid_dir).videos).collect()
    leaders = sorted({(r.date_extract, r.attribute, r.leader_changed) for r in rows if r.is_leading})
    assert leaders
    assert [c for _, _, c in leaders] == [False] + [a[1] != b[1] for a, b in zip(leaders, leaders[1:])]


def test_database_address_comes_from_the_setting(spark):
    assert target_url(spark).startswith("jdbc:derby:memory:")
    spark.conf.set(URL_SETTING, "jdbc:example:target")
    try:
        assert target_url(spark) == "jdbc:example:target"
    finally:
        spark.conf.unset(URL_SETTING)
