"""Streaming jobs run over a tables folder: every landed file available now is
processed, results land under a fresh folder in the session's shared folder,
and the final table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.operators.model import Warehouse
from rankwatch.session import ensure_worker_imports, run_dir
from rankwatch.sources.landing import table_landing
from rankwatch.sources.tables import Tables
from rankwatch.streaming import incremental, monitors


def incremental_daily_load_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_dir(spark, "incremental")
    warehouse = Warehouse(spark, f"{root}/warehouse").seed(t.channels)
    dates = incremental.incremental_daily_load(
        spark, warehouse, table_landing(tables_dir, "search_pages"), table_landing(tables_dir, "video_details"),
        f"{root}/checkpoint",
    )
    return warehouse.videos().where(F.col("date_extract").isin(dates))


def stream_page_dedup_job(spark, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "page-dedup")
    return monitors.stream_page_dedup(spark, table_landing(tables_dir, "search_pages"), f"{root}/out", f"{root}/checkpoint")


def stream_snapshot_completion_job(spark, tables_dir: str) -> DataFrame:
    ensure_worker_imports(spark)
    root = run_dir(spark, "completion")
    return monitors.stream_snapshot_completion(
        spark, table_landing(tables_dir, "search_pages"), f"{root}/out", f"{root}/checkpoint"
    )


def hourly_landing_counts_job(spark, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "hourly")
    return monitors.hourly_landing_counts(spark, table_landing(tables_dir, "search_pages"), f"{root}/out", f"{root}/checkpoint")


def lookup_sessions_job(spark, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "sessions")
    return monitors.lookup_sessions(spark, table_landing(tables_dir, "video_details"), f"{root}/out", f"{root}/checkpoint")


def video_stats_current_job(spark, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "stats")
    return monitors.video_stats_current(spark, table_landing(tables_dir, "video_details"), f"{root}/out", f"{root}/checkpoint")
