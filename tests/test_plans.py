"""Physical plans: no row-at-a-time Python, no pairwise products, no window over
all rows, and filters and column pruning that reach the Parquet scan."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankwatch.jobs import all_jobs

JOBS = all_jobs()
# Jobs that run (or write) while being planned; their plans are checked elsewhere.
EAGER = {"incremental_daily_load", "stream_page_dedup", "stream_snapshot_completion", "hourly_landing_counts",
         "lookup_sessions", "video_stats_current", "daily_load", "replay_archive", "replace_fact_days",
         "raw_extract_load", "publish_to_database", "export_archive_csv", "repair_doubled_loads",
         "quarantine_bad_values", "load_staging", "read_csv_snapshot", "top10_entry_model",
         "channel_outrank_score", "query_clusters_shared_videos", "search_budget_plan",
         "catch_up_warehouse", "redact_removed_videos", "rank_history_update", "reset_tables", "staging_lifecycle"}
# Whole-table totals: a one-row final aggregate after partial aggregation.
GLOBAL_TOTALS = {"approx_heavy_channels", "audit_warehouse", "check_not_null", "title_term_lift"}
# Compares each day with the one before, over one row per calendar day.
OVER_DAYS = {"attribute_importance_by_day"}


def plan_text(df):
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


def unpartitioned_windows(plan):
    """Windows that list nothing but an order after their expressions."""
    after = re.findall(r"Window \[.*\], \[([^\[\]]*)\](?:, \[[^\[\]]*\])?$", plan, flags=re.M)
    lone = re.findall(r"Window \[.* AS [^\[\]]*\], \[([^\[\]]*)\]$", plan, flags=re.M)
    assert len(after) == len(re.findall(r"\bWindow \[", plan)), "a window that this pattern does not read"
    return [spec for spec in lone if " ASC" in spec or " DESC" in spec]


def test_window_without_partitioning_is_found(spark):
    rows = spark.range(10).withColumn("x", F.col("id") % 3)
    numbered = lambda window: plan_text(rows.select("x", F.row_number().over(window).alias("r")))
    assert unpartitioned_windows(numbered(Window.orderBy("id")))
    assert not unpartitioned_windows(numbered(Window.partitionBy("x").orderBy("id")))
    assert not unpartitioned_windows(plan_text(rows.select(F.count("id").over(Window.partitionBy("x")).alias("r"))))


@pytest.mark.parametrize("name", sorted(set(JOBS) - EAGER))
def test_plan_shape(spark, small_dir, name):
    plan = plan_text(JOBS[name](spark, small_dir))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    if name not in OVER_DAYS:
        assert not unpartitioned_windows(plan)
    if name not in GLOBAL_TOTALS | OVER_DAYS:
        assert "SinglePartition" not in plan


def test_flagship_prunes_and_pushes_down(spark, small_dir):
    df = JOBS["top_channel_popularity"](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(rank,100)" in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_reports_without_text_do_not_read_it(spark, small_dir):
    for name in ("channel_search_presence", "video_query_reach", "rank1_tenure", "channel_daily_leadership"):
        plan = JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
        assert schemas and all("description" not in s for s in schemas), name
