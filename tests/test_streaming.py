"""Streaming jobs fed file by file, with restarts, late dates and page copies,
give the same final tables as the batch computations over all input."""

import shutil
import tempfile

from pyspark.sql import functions as F

from rankwatch.operators.model import Warehouse
from rankwatch.plans import streams
from rankwatch.plans.loads import daily_load
from rankwatch.plans.reference_sql import reference_sql
from rankwatch.sources.landing import lookups_landing, pages_landing
from rankwatch.sources.tables import Tables
from rankwatch.streaming import incremental, monitors, sinks
from tests.builders import item, lookup, lookups, page, pages
from tests.compare import assert_same, duck


def _land(df, folder, parts):
    """Write ``df`` into ``folder`` as one file per date group, in date order."""
    dates = sorted(r[0] for r in df.select("date_extract").distinct().collect())
    groups = [dates[i::parts] for i in range(parts)]
    for group in groups:
        df.where(F.col("date_extract").isin(group)).coalesce(1).write.mode("append").parquet(folder)


def test_incremental_load_equals_batch_load_after_restart_and_late_date(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="rankwatch-stream-")
    pages_dir, lookups_dir = f"{root}/pages", f"{root}/lookups"
    dates = sorted(r[0] for r in t.search_pages.select("date_extract").distinct().collect())
    early, late = dates[:-1], dates[-1:]
    # First run: lookups of every early date, but only half of their pages.
    early_pages = t.search_pages.where(F.col("date_extract").isin(early))
    _land(early_pages.where(F.col("page_no") % 2 == 1), pages_dir, 2)
    _land(t.video_details.where(F.col("date_extract").isin(early)), lookups_dir, 2)
    wh = Warehouse(spark, f"{root}/wh").seed(t.channels, t.videos)
    pages, lookups = pages_landing(pages_dir), lookups_landing(lookups_dir)
    incremental.incremental_daily_load(spark, wh, pages, lookups, f"{root}/ckpt", max_files_per_trigger=1)
    # Restart: the other pages, one page landed twice, and a late date.
    _land(early_pages.where(F.col("page_no") % 2 == 0), pages_dir, 1)
    early_pages.limit(1).withColumn("page_id", F.col("page_id") + 10**9).write.mode("append").parquet(pages_dir)
    _land(t.search_pages.where(F.col("date_extract").isin(late)), pages_dir, 1)
    _land(t.video_details.where(F.col("date_extract").isin(late)), lookups_dir, 1)
    incremental.incremental_daily_load(spark, wh, pages, lookups, f"{root}/ckpt", max_files_per_trigger=1)
    # Batch load of everything into a second warehouse.
    batch = Warehouse(spark, f"{root}/batch").seed(t.channels, t.videos)
    daily_load(batch, t.search_pages, t.video_details)
    got = sorted(tuple(r) for r in wh.videos().collect())
    want = sorted(tuple(r) for r in batch.videos().collect())
    assert got == want
    assert sorted(tuple(r) for r in wh.channels().collect()) == sorted(tuple(r) for r in batch.channels().collect())


def test_page_dedup_over_many_batches(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="rankwatch-stream-")
    _land(t.search_pages, f"{root}/pages", 3)
    out = monitors.stream_page_dedup(spark, pages_landing(f"{root}/pages"), f"{root}/out", f"{root}/ckpt",
                                     max_files_per_trigger=1)
    assert_same(out, duck(small_dir), reference_sql("stream_page_dedup"))


def test_completion_and_hourly_counts_over_many_batches(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="rankwatch-stream-")
    _land(t.search_pages.orderBy("landed_at"), f"{root}/pages", 3)
    landing = pages_landing(f"{root}/pages")
    con = duck(small_dir)
    done = monitors.stream_snapshot_completion(spark, landing, f"{root}/done", f"{root}/ck1", max_files_per_trigger=1)
    assert_same(done, con, reference_sql("stream_snapshot_completion"))
    hourly = monitors.hourly_landing_counts(spark, landing, f"{root}/hourly", f"{root}/ck2", max_files_per_trigger=1)
    assert_same(hourly, con, reference_sql("hourly_landing_counts"))


def test_lookup_sessions_and_current_stats_over_many_batches(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="rankwatch-stream-")
    _land(t.video_details, f"{root}/lookups", 3)
    landing = lookups_landing(f"{root}/lookups")
    con = duck(small_dir)
    sessions = monitors.lookup_sessions(spark, landing, f"{root}/s", f"{root}/ck1", max_files_per_trigger=1)
    assert_same(sessions, con, reference_sql("lookup_sessions"))
    stats = monitors.video_stats_current(spark, landing, f"{root}/v", f"{root}/ck2", max_files_per_trigger=1)
    assert_same(stats, con, reference_sql("video_stats_current"))


def test_hourly_counts_do_not_depend_on_arrival_order(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="rankwatch-stream-")
    dates = sorted((r[0] for r in t.search_pages.select("date_extract").distinct().collect()), reverse=True)
    for day in dates:
        t.search_pages.where(F.col("date_extract") == day).coalesce(1).write.mode("append").parquet(f"{root}/pages")
    hourly = monitors.hourly_landing_counts(spark, pages_landing(f"{root}/pages"), f"{root}/out", f"{root}/ck",
                                            max_files_per_trigger=1)
    assert_same(hourly, duck(small_dir), reference_sql("hourly_landing_counts"))


def test_page_dedup_and_current_stats_resume_after_a_stop(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="rankwatch-stream-")
    dates = sorted(r[0] for r in t.search_pages.select("date_extract").distinct().collect())
    first, rest = dates[: len(dates) // 2], dates[len(dates) // 2:]
    con = duck(small_dir)
    pages, lookups = pages_landing(f"{root}/pages"), lookups_landing(f"{root}/lookups")
    for part in (first, rest):
        t.search_pages.where(F.col("date_extract").isin(part)).write.mode("append").parquet(f"{root}/pages")
        t.video_details.where(F.col("date_extract").isin(part)).write.mode("append").parquet(f"{root}/lookups")
        dedup = monitors.stream_page_dedup(spark, pages, f"{root}/dedup", f"{root}/ck1")
        stats = monitors.video_stats_current(spark, lookups, f"{root}/stats", f"{root}/ck2")
    assert_same(dedup, con, reference_sql("stream_page_dedup"))
    assert_same(stats, con, reference_sql("video_stats_current"))


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        sinks.replace_partitions(spark.range(0, 100_000, 1, 8).selectExpr("uuid() AS value", "1 AS day"), str(tmp_path / "days"), "day")
    finally:
        spark.conf.set(setting, before)
    assert len(list((tmp_path / "days" / "day=1").glob("*.parquet"))) > 1


def test_late_copy_moves_completion_to_its_landing(spark, tmp_path):
    """A copy that landed before all others of its page, but arrives after completion."""
    landing = pages_landing(str(tmp_path / "pages"))
    run = lambda: monitors.stream_snapshot_completion(spark, landing, str(tmp_path / "done"), str(tmp_path / "ck")).collect()
    arrive = lambda *rows: pages(spark, list(rows)).write.mode("append").parquet(str(tmp_path / "pages"))
    arrive(page(1, 1, [item("a")], landed="2024-03-02T09:00:00"), page(2, 2, [], token=None, landed="2024-03-02T10:00:00"))
    assert [(r["pages"], r["completed_at"].hour) for r in run()] == [(2, 10)]
    arrive(page(3, 2, [], token=None, landed="2024-03-02T05:00:00"), page(4, 1, [item("a")], landed="2024-03-02T11:00:00"))
    assert [(r["pages"], r["completed_at"].hour) for r in run()] == [(2, 9)]


def test_streams_read_tables_of_one_file_and_of_many(spark, tmp_path):
    landed = pages(spark, [page(i, i, [item(f"v{i}")], token=None if i == 3 else "next") for i in (1, 2, 3)])
    looked_up = lookups(spark, [lookup(i, f"v{i}", "statistics", i, views="5") for i in (1, 2, 3)])
    for name, rows in (("search_pages", landed), ("video_details", looked_up)):
        rows.repartition(3).write.parquet(f"{tmp_path}/many/{name}.parquet")
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        (file,) = (tmp_path / name).glob("part-*.parquet")
        (tmp_path / "one").mkdir(exist_ok=True)
        shutil.copy(file, tmp_path / "one" / f"{name}.parquet")
    for folder in ("one", "many"):
        tables = str(tmp_path / folder)
        assert sorted(r.page_id for r in streams.stream_page_dedup_job(spark, tables).collect()) == [1, 2, 3]
        assert sum(r.lookups for r in streams.lookup_sessions_job(spark, tables).collect()) == 3
