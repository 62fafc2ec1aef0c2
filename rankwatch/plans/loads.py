"""Loads: landed responses to raw hits, raw hits to staging, staging to the warehouse.

* ``daily_load``: landed pages and lookups -> archive, new channels, fact dates.
* ``replay_archive``: archived raw hits -> the same cleaning and business load.
* ``raw_extract_load``: landed hits straight into a relational raw table.

Intermediate results that several steps read (raw hits, staging rows) are written to
staging tables in the shared folder, which go when the load ends: the lineage is cut, and
an executor lost mid-load costs a retried task, not a recomputation of the whole extraction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.functions.columns import cast_counts, publish_time
from rankwatch.operators.clean import clean_rank
from rankwatch.operators.extract import (
    DAILY_PAGE_CAP,
    SCRIPT_PAGE_CAP,
    explode_hits,
    extract_hits,
    used_pages,
)
from rankwatch.operators.model import Warehouse
from rankwatch.operators.quality import null_counts, raise_on_violations
from rankwatch.operators.staging import Staging
from rankwatch.schemas import FACT_COLS, SNAPSHOT
from rankwatch.session import run_dir, shared_dir
from rankwatch.sources import archive, database
from rankwatch.sources.tables import Tables

RAW_TABLE_COLS = (
    "query", "region", "rank", "date_extract", "video_id", "title", "description",
    "view_count", "like_count", "comment_count", "time_published", "channel_id", "channel_title",
)


@dataclass
class LoadResult:
    """Fact rows now stored for the loaded dates, the dates, and (for loads from
    landed responses) the hits whose lookups were missing or empty."""

    facts: DataFrame
    dates: list
    missing_lookups: DataFrame | None = None


def landed_dates(pages: DataFrame) -> list:
    """The snapshot dates present in landed pages (one value per calendar day)."""
    return sorted(r[0] for r in pages.select("date_extract").distinct().collect())


def missing_lookups(pages: DataFrame, details: DataFrame, max_pages: int = DAILY_PAGE_CAP) -> DataFrame:
    """Hits with a video id whose snippet or statistics lookup is absent or empty."""
    return without_lookups(explode_hits(used_pages(pages, max_pages)), details)


def without_lookups(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Those of the hits with a video id that lack a snippet or statistics lookup with items."""
    hits = hits.where(F.length("video_id") > 0)
    parts = details.groupBy("date_extract", "video_id").agg(
        F.expr("min_by(size(response.items) > 0, fetch_seq) FILTER (WHERE part = 'snippet')").alias("_snippet"),
        F.expr("min_by(size(response.items) > 0, fetch_seq) FILTER (WHERE part = 'statistics')").alias("_stats"),
    )
    joined = hits.join(parts, ["date_extract", "video_id"], "left")
    return joined.where(~F.coalesce(F.col("_snippet"), F.lit(False)) | ~F.coalesce(F.col("_stats"), F.lit(False))).select(
        *SNAPSHOT, "pos", "video_id",
        F.coalesce(F.col("_snippet"), F.lit(False)).alias("has_snippet"),
        F.coalesce(F.col("_stats"), F.lit(False)).alias("has_statistics"),
    )


def daily_load(warehouse: Warehouse, pages: DataFrame, details: DataFrame,
               max_pages: int = DAILY_PAGE_CAP, mode: str = "replace") -> LoadResult:
    """Load every landed snapshot date: archive raw hits, insert channels, replace
    (or, with ``mode="append"``, add to) the fact dates, and report missing lookups."""
    dates = landed_dates(pages)
    with Staging(warehouse.spark) as staging:
        raw = staging.raw_hits(extract_hits(pages, details, max_pages))
        facts = warehouse.load_staged(staging.ranked(clean_rank(raw, by_date=True)), dates, raw_hits=raw, mode=mode)
        missing = warehouse.report_missing_lookups(without_lookups(raw, details), dates)
    return LoadResult(facts, dates, missing)


def replay_archive(warehouse: Warehouse, raw_hits: DataFrame, mode: str = "replace") -> LoadResult:
    """Reload archived raw hits through the same cleaning, ranking and business load."""
    dates = landed_dates(raw_hits)
    with Staging(warehouse.spark) as staging:
        facts = warehouse.load_staged(staging.ranked(clean_rank(raw_hits, by_date=True)), dates, mode=mode)
    return LoadResult(facts, dates)


def replace_fact_days(warehouse: Warehouse, raw_hits: DataFrame) -> DataFrame:
    """Write the cleaned dates of ``raw_hits`` into the fact table, validating first."""
    dates = landed_dates(raw_hits)
    with Staging(warehouse.spark) as staging:
        staged = staging.ranked(clean_rank(raw_hits, by_date=True)).select(*FACT_COLS)
        raise_on_violations(null_counts(staged))
        warehouse.replace_dates(staged, dates, gathered=True)
    return warehouse.videos()


def raw_extract_rows(pages: DataFrame, details: DataFrame, max_pages: int = SCRIPT_PAGE_CAP) -> DataFrame:
    """Landed hits with their details, cast but neither dropped, filled nor de-duplicated."""
    hits = extract_hits(pages, details, max_pages)
    hits = cast_counts(hits).withColumn("time_published", publish_time("time_published"))
    return hits.withColumnRenamed("pos", "rank").select(*RAW_TABLE_COLS)


def raw_extract_load(spark: SparkSession, pages: DataFrame, details: DataFrame, url: str,
                     table: str = "RAW_HITS", max_pages: int = SCRIPT_PAGE_CAP) -> DataFrame:
    """Append raw rows to a relational table (video id nullable) and read the table back."""
    rows = raw_extract_rows(pages, details, max_pages)
    database.write_table(rows, url, table, mode="append")
    # A page has at most 50 hits, so ranks divide the table evenly.
    back = database.read_table(spark, url, table, {"preferTimestampNTZ": "true"}, ("rank", 1, 50 * max_pages, 2 * max_pages))
    return back.select(*RAW_TABLE_COLS)


def publish_to_database(spark: SparkSession, channels: DataFrame, videos: DataFrame, url: str) -> DataFrame:
    """Copy the dimension, then the fact table, replacing both targets; report the counts."""
    report = []
    for name, df in (("channels", channels), ("videos", videos.select(*FACT_COLS))):
        written = df.count()
        database.write_table(df, url, name.upper(), mode="overwrite")
        report.append((name, written, database.count_rows(spark, url, name.upper())))
    return spark.createDataFrame(report, "table_name STRING, rows_written BIGINT, rows_in_target BIGINT")


def export_archive(spark: SparkSession, raw_hits: DataFrame, path: str) -> DataFrame:
    """Write raw hits to the CSV archive and read them back."""
    archive.write_archive(raw_hits, path, "gzip")
    return archive.read_archive(spark, path)


# Loads into a lasting warehouse, over chosen days.

def between(rows: DataFrame, first_day: str | None, last_day: str | None) -> DataFrame:
    """Rows whose snapshot date lies in the range; an end that is None is open."""
    if first_day:
        rows = rows.where(F.col("date_extract") >= F.lit(first_day).cast("date"))
    if last_day:
        rows = rows.where(F.col("date_extract") <= F.lit(last_day).cast("date"))
    return rows


def load_days(spark: SparkSession, tables_dir: str, warehouse_dir: str,
              first_day: str | None = None, last_day: str | None = None) -> LoadResult:
    """Load the landed days of the range into the warehouse at ``warehouse_dir``,
    which is created if it does not exist. Other days stay untouched."""
    shared_dir(spark)
    t = Tables(spark, tables_dir)
    pages, details = (between(df, first_day, last_day) for df in (t.search_pages, t.video_details))
    return daily_load(Warehouse(spark, warehouse_dir).create(), pages, details)


def replay_days(spark: SparkSession, warehouse_dir: str,
                first_day: str | None = None, last_day: str | None = None) -> LoadResult:
    """Reload the days of the range from the warehouse's own archive."""
    shared_dir(spark)
    warehouse = Warehouse(spark, warehouse_dir).create()
    return replay_archive(warehouse, between(warehouse.archived_hits(), first_day, last_day))


# Jobs over a tables folder. Jobs that write start a fresh warehouse under the
# session's shared folder, seeded with the folder's channels. Facts are copied only
# where the result includes days that the job does not load.

def _warehouse(spark, tables: Tables, name: str, with_facts: bool = False) -> Warehouse:
    return Warehouse(spark, run_dir(spark, name)).seed(tables.channels, tables.videos if with_facts else None)


def extract_raw_hits_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract_hits(t.search_pages, t.video_details)


def clean_rank_hits_job(spark, tables_dir: str) -> DataFrame:
    return clean_rank(Tables(spark, tables_dir).raw_hits)


def load_new_channels_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _warehouse(spark, t, "new-channels").insert_new_channels(clean_rank(t.raw_hits))


def replace_fact_days_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return replace_fact_days(_warehouse(spark, t, "replace-fact-days", with_facts=True), t.raw_hits)


def daily_load_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_load(_warehouse(spark, t, "daily-load"), t.search_pages, t.video_details).facts


def replay_archive_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return replay_archive(_warehouse(spark, t, "replay"), t.raw_hits).facts


def raw_extract_load_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return raw_extract_load(spark, t.search_pages, t.video_details, database.target_url(spark))


def publish_to_database_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return publish_to_database(spark, t.channels, t.videos, database.target_url(spark))


def export_archive_csv_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return export_archive(spark, t.raw_hits, run_dir(spark, "archive") + "/archive")


