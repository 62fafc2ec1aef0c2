"""Equivalences the warehouse relies on: replaying the archive equals the daily
load, and reports do not depend on how the input is partitioned or ordered."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rankwatch.operators.model import Warehouse
from rankwatch.plans import channels, snapshots, trends
from rankwatch.plans.loads import daily_load, replay_archive
from rankwatch.sources.archive import read_archive
from rankwatch.sources.tables import Tables


def test_replaying_the_archive_equals_the_daily_load(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="rankwatch-eq-")
    daily = Warehouse(spark, f"{root}/daily").seed(t.channels, t.videos)
    result = daily_load(daily, t.search_pages, t.video_details)
    replayed = Warehouse(spark, f"{root}/replay").seed(t.channels, t.videos)
    replay_archive(replayed, read_archive(spark, daily.archive_path))
    assert sorted(tuple(r) for r in replayed.videos().collect()) == sorted(tuple(r) for r in daily.videos().collect())
    assert sorted(tuple(r) for r in replayed.channels().collect()) == sorted(tuple(r) for r in daily.channels().collect())
    assert set(result.dates) == {r[0] for r in t.search_pages.select("date_extract").distinct().collect()}


def test_loading_twice_changes_nothing(spark, small_dir):
    t = Tables(spark, small_dir)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="rankwatch-eq-") + "/wh").seed(t.channels, t.videos)
    daily_load(wh, t.search_pages, t.video_details)
    once = sorted(tuple(r) for r in wh.videos().collect())
    daily_load(wh, t.search_pages, t.video_details)
    assert sorted(tuple(r) for r in wh.videos().collect()) == once


REPORTS = [
    snapshots.channel_search_presence, snapshots.adjacent_rank_comparison, snapshots.rank_attribute_correlation,
    snapshots.most_viewed_per_snapshot, trends.top_n_churn, trends.rank1_tenure, trends.presence_streaks,
    channels.channel_daily_share, channels.weekly_channel_summary,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_do_not_depend_on_partitioning(spark, odd_dir, report):
    videos = Tables(spark, odd_dir).videos

    def rows(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    assert rows(report(videos.repartition(1))) == rows(report(videos.repartition(11, F.rand(3)).orderBy(F.rand(5))))
