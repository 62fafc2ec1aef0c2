"""The order of searches against a plain count at every place, and running totals over a table."""

import datetime as dt
import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankwatch.operators.ordering import in_order
from rankwatch.plans.coverage import search_budget_plan


def check_order(spark, sets):
    """Every place adds at least 90 % of the most that any search not placed before would add."""
    data = [(name, "RU", dt.date(2024, 1, 1), video) for name, videos in sets.items() for video in videos for _ in range(2)]
    found = search_budget_plan(spark.createDataFrame(data, "query STRING, region STRING, date_extract DATE, video_id STRING")).collect()
    found = sorted(found, key=lambda r: r["place"])
    assert [r["place"] for r in found] == list(range(1, len(sets) + 1))
    covered, every = set(), set().union(*sets.values())
    for at, row in enumerate(found):
        new = len(sets[row["query"]] - covered)
        best = max(len(sets[r["query"]] - covered) for r in found[at:])
        covered |= sets[row["query"]]
        assert (row["videos"], row["new_videos"]) == (len(sets[row["query"]]), new)
        assert 10 * new >= 9 * best
        assert row["covered_share"] == pytest.approx(len(covered) / len(every))
    assert found[-1]["covered_share"] == 1


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=8))
def test_random_searches(spark, sets):
    check_order(spark, {f"q{n}": set(map(str, videos)) for n, videos in enumerate(sets)})


def test_copies_nested_and_chained_searches(spark):
    sets = {f"copy{n}": set(range(50)) for n in range(3)}
    sets |= {f"nested{n}": set(range(5 * n + 1)) for n in range(8)}
    sets |= {f"chain{n}": set(range(100 + 10 * n, 120 + 10 * n)) for n in range(10)}
    sets |= {"apart": set(range(500, 545)), "empty id": {""}}
    check_order(spark, {name: set(map(str, videos)) for name, videos in sets.items()})


def test_running_totals_over_partitions(spark):
    rows = spark.range(1000).withColumn("key", F.col("id") * 7 % 1000)
    found = in_order(rows, [F.col("key").desc()], {"place": F.lit(1), "total": F.col("id")}).collect()
    found = sorted(found, key=lambda r: -r["key"])
    assert [r["place"] for r in found] == list(range(1, 1001))
    assert [r["total"] for r in found] == list(itertools.accumulate(r["id"] for r in found))
