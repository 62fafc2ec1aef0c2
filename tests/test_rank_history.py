"""The stored day-over-day report equals the full one, however the days arrive."""

import datetime as dt

import pytest

from rankwatch.plans.history import RankHistory, rank_history_update_job
from rankwatch.plans.reference_sql import reference_sql
from rankwatch.plans.trends import rank_day_over_day
from rankwatch.schemas import VIDEOS_DDL
from tests.compare import assert_same, duck

SEEN = {1: "abc", 2: "ba", 4: "cad", 5: "d", 6: "abcd"}


def facts(spark, days):
    """Made-up snapshots: the videos of each day in rank order."""
    published = dt.datetime(2024, 1, 1)
    rows = [
        (query, "RU", rank, dt.date(2024, 3, day), video, "t", None, 10 * day + rank, 0, 0, published, "c")
        for query in ("one", "two") for day in days for rank, video in enumerate(SEEN[day], 1)
    ]
    return spark.createDataFrame(rows, VIDEOS_DDL)


@pytest.mark.parametrize("order", [(1, 2, 4, 5, 6), (1, 4, 2, 5, 6), (2, 1, 6, 4, 5)])
def test_days_one_by_one_equal_the_full_report(spark, tmp_path, order):
    history = RankHistory(spark, str(tmp_path))
    for n, day in enumerate(order, 1):
        history.update(facts(spark, order[:n]), [dt.date(2024, 3, day)])
    found, wanted = history.report(), rank_day_over_day(facts(spark, order))
    rows = lambda df: sorted(map(str, df.select(*wanted.columns).collect()))
    assert rows(found) == rows(wanted)


def test_last_day_alone_completes_the_report(spark, small_dir):
    assert_same(rank_history_update_job(spark, small_dir), duck(small_dir), reference_sql("rank_day_over_day"))
