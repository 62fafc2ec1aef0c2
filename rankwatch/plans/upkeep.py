"""Upkeep of a lasting warehouse: catching up, redaction, reset, and the staging of loads.

* ``catch_up_warehouse``: load every date that the fact table lacks, from wherever it is held.
* ``replay_named_day``: repair one day from its files in the original archive layout.
* ``reconcile_archive_facts``: compare the fact table with what the archive would give.
* ``redact_removed_videos``: blank stored text of videos that the platform took down.
* ``reset_tables``: start the tables of a catalog afresh.
* ``staging_lifecycle``: load through a staging table that is gone afterwards, also on failure.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.operators import catalog
from rankwatch.operators.clean import clean_rank
from rankwatch.operators.extract import DAILY_PAGE_CAP, extract_hits
from rankwatch.operators.facts import FINGERPRINT_COLS
from rankwatch.operators.model import Warehouse, with_fingerprint
from rankwatch.operators.staging import Staging, tables_left
from rankwatch.plans.loads import LoadResult, landed_dates, replay_archive, without_lookups
from rankwatch.schemas import FACT_COLS, RAW_COLS, SNAPSHOT
from rankwatch.session import run_dir, shared_dir
from rankwatch.sources import archive, database
from rankwatch.sources.tables import Tables


# Catching up.

def catch_up(warehouse: Warehouse, pages: DataFrame, details: DataFrame, raw_hits: DataFrame,
             dates: Iterable | None = None, database_url: str | None = None, max_pages: int = DAILY_PAGE_CAP) -> LoadResult:
    """Load the dates that the fact table lacks, or exactly the named ``dates``.

    A date with landed pages is extracted from them and archived; any other comes from the
    archived ``raw_hits``. All dates are loaded together, with the result that loading them one
    by one in date order would have. Rows of other dates are not touched. Nothing is written
    unless all loaded rows pass the constraint checks. With a database address, the loaded
    dates and channels that are new there are written to the database too.
    """
    landed, archived = set(landed_dates(pages)), set(landed_dates(raw_hits))
    wanted = (landed | archived) - warehouse.loaded_dates() if dates is None else set(dates)
    unknown = wanted - landed - archived
    if unknown:
        raise ValueError(f"neither landed nor archived: {', '.join(map(str, sorted(unknown)))}")
    fresh, wanted = sorted(wanted & landed), sorted(wanted)
    on = lambda rows, days: rows.where(F.col("date_extract").isin(days))
    if not wanted:
        return LoadResult(warehouse.videos().limit(0), [])
    with Staging(warehouse.spark) as staging:
        details = on(details, fresh)
        hits = staging.raw_hits(extract_hits(on(pages, fresh), details, max_pages))
        replayed = on(raw_hits, sorted(set(wanted) - landed)).select(*RAW_COLS)
        ranked = staging.ranked(clean_rank(hits.unionByName(replayed), by_date=True))
        facts = warehouse.load_staged(ranked, wanted, raw_hits=hits, archived_dates=fresh)
        missing = warehouse.report_missing_lookups(without_lookups(hits, details), fresh)
    if database_url:
        database.publish_dates(facts, warehouse.channels(), wanted, database_url)
    return LoadResult(facts, wanted, missing)


def with_titles(warehouse: Warehouse) -> DataFrame:
    """All fact rows with their channel's title, null where the dimension lacks the channel."""
    return warehouse.videos().join(warehouse.channels(), "channel_id", "left").select(*FACT_COLS, "channel_title")


def catch_up_days(spark: SparkSession, tables_dir: str, warehouse_dir: str, dates: Iterable | None = None) -> LoadResult:
    """Bring the warehouse at ``warehouse_dir`` up to date from landed tables and its own archive."""
    shared_dir(spark)
    t, warehouse = Tables(spark, tables_dir), Warehouse(spark, warehouse_dir).create()
    url = spark.conf.get(database.URL_SETTING, None)
    return catch_up(warehouse, t.search_pages, t.video_details, warehouse.archived_hits(), dates, url)


def catch_up_warehouse_job(spark, tables_dir: str) -> DataFrame:
    """All fact rows after a warehouse with the given channels and facts has caught up."""
    t = Tables(spark, tables_dir)
    warehouse = Warehouse(spark, run_dir(spark, "catch-up")).seed(t.channels, t.videos)
    catch_up(warehouse, t.search_pages, t.video_details, t.raw_hits, database_url=spark.conf.get(database.URL_SETTING, None))
    return with_titles(warehouse)


# One day from the ten-column archive.

def replay_named_day(warehouse: Warehouse, archive_path: str, day: date) -> LoadResult:
    """Reload one day from its ten-column files; every other day stays as it is.

    Those files hold no position and no difference between empty and missing text, so the order
    of their rows stands for the position, and hits with an empty key are dropped.
    """
    return replay_archive(warehouse, archive.read_ten_column_files(warehouse.spark, archive_path, dates=[day]))


def replay_named_day_job(spark, tables_dir: str) -> DataFrame:
    """All fact rows after the latest archived day was reloaded from ten-column files."""
    t, folder = Tables(spark, tables_dir), run_dir(spark, "named-day")
    warehouse = Warehouse(spark, f"{folder}/warehouse").seed(t.channels, t.videos)
    archive.write_ten_column_files(t.raw_hits, f"{folder}/archive", "gzip")
    latest = t.raw_hits.agg(F.max("date_extract")).first()[0]
    if latest:
        replay_named_day(warehouse, f"{folder}/archive", latest)
    return warehouse.videos()


def reconcile_archive(videos: DataFrame, raw_hits: DataFrame) -> DataFrame:
    """Per snapshot, how the fact rows compare with those that its archive would give.

    Equal rows are paired one to one: ``missing_rows`` are expected but not loaded, ``extra_rows``
    loaded but not expected, second copies included.
    """
    side = lambda rows, loaded: with_fingerprint(rows).select(*SNAPSHOT, *FINGERPRINT_COLS, F.lit(loaded).alias("loaded"))
    both = side(clean_rank(raw_hits), 0).unionByName(side(videos, 1))
    counted = both.groupBy(*SNAPSHOT, *FINGERPRINT_COLS).agg(F.count_if(F.col("loaded") == 0).alias("expected"), F.sum("loaded").alias("loaded"))
    found = counted.groupBy(*SNAPSHOT).agg(F.sum("expected").alias("expected"), F.sum("loaded").alias("loaded"), F.sum(F.least("expected", "loaded")).alias("matched"))
    return found.withColumns({"missing_rows": F.col("expected") - F.col("matched"), "extra_rows": F.col("loaded") - F.col("matched")})


def reconcile_archive_facts_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile_archive(t.videos, t.raw_hits)


# Redaction.

def removed_videos(details: DataFrame) -> DataFrame:
    """Videos without any item in the lookups of their latest date, with the last dates looked up and found."""
    found = F.coalesce(F.size("response.items"), F.lit(0)) > 0
    per_video = details.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.max("date_extract").alias("last_lookup"), F.max(F.when(found, F.col("date_extract"))).alias("last_found")
    )
    return per_video.where(F.col("last_found").isNull() | (F.col("last_found") < F.col("last_lookup")))


# Removed videos whose ids every task holds in memory at once.
IDS_PER_PASS = 500_000


def blanked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows with the title and description of the given videos blanked, each row where it was read."""
    marked = rows.join(F.broadcast(ids.withColumn("_removed", F.lit(True))), "video_id", "left")
    return marked.withColumns({c: F.when(F.col("_removed").isNull(), F.col(c)) for c in ("title", "description")})


def redact(rows: DataFrame, ids: DataFrame, rewrite: Callable[[DataFrame], None]) -> DataFrame:
    """Blank title and description of videos in one stored table; count the rows per video and date.

    Only dates that hold such text are written again, straight from the files that are replaced.
    """
    texts = rows.where(F.col("title").isNotNull() | F.col("description").isNotNull())
    counted = texts.join(F.broadcast(ids), "video_id", "left_semi").groupBy("video_id", "date_extract").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    dates = landed_dates(counted)
    if dates:
        rewrite(blanked(rows.where(F.col("date_extract").isin(dates)), ids))
    return counted


def redact_removed(warehouse: Warehouse, details: DataFrame, ids_per_pass: int = IDS_PER_PASS) -> DataFrame:
    """Blank the stored titles and descriptions of removed videos in the fact table and the archive.

    One row per removed video: ``last_lookup``, ``last_found``, and the numbers of fact and archive
    rows that still held text. A second run finds nothing left and writes nothing. More than about
    ``ids_per_pass`` removed videos take several passes over the tables.
    """
    removed = removed_videos(details).checkpoint(eager=True)
    passes = removed.count() // ids_per_pass + 1
    report = removed
    for name, stored, rewrite in (
        ("fact_rows", warehouse.videos, warehouse.rewrite_facts), ("archive_rows", warehouse.archived_hits, warehouse.rewrite_archive),
    ):
        share = lambda n: removed.where(F.pmod(F.hash("video_id"), F.lit(passes)) == n).select("video_id")
        counted = reduce(DataFrame.unionByName, [redact(stored(), share(n), rewrite) for n in range(passes)])
        report = report.join(counted.groupBy("video_id").agg(F.sum("n").alias(name)), "video_id", "left")
    return report.select("video_id", "last_lookup", "last_found", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("fact_rows", "archive_rows")))


def redact_removed_videos_job(spark, tables_dir: str) -> DataFrame:
    """Redaction of a warehouse that holds the given facts and archive."""
    t = Tables(spark, tables_dir)
    warehouse = Warehouse(spark, run_dir(spark, "redaction")).seed(t.channels, t.videos)
    warehouse.archive(t.raw_hits)
    return redact_removed(warehouse, t.video_details)


# Tables in the catalog, and staging.

def reset_tables_job(spark, tables_dir: str) -> DataFrame:
    """Reset of a catalog's tables that hold the given channels and facts."""
    t = Tables(spark, tables_dir)
    namespace = f"rankwatch_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    for name, rows in (("channels", t.channels), ("videos", t.videos)):
        catalog.create_table(spark, namespace, name)
        catalog.fill_table(rows, namespace, name)
    return catalog.reset_tables(spark, namespace)


class LoadRefused(RuntimeError):
    """Raised by a check that stops a load before it writes."""


def staged_load(warehouse: Warehouse, raw_hits: DataFrame, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Load archived hits through a staging table; ``check`` sees the filled table and may raise to stop the load."""
    with Staging(warehouse.spark) as staging:
        ranked = staging.ranked(clean_rank(raw_hits, by_date=True))
        if check:
            check(ranked)
        return warehouse.load_staged(ranked, landed_dates(raw_hits))


def staging_lifecycle_job(spark, tables_dir: str) -> DataFrame:
    """Two loads of the same hits, one stopped after staging and one complete, and what each leaves behind."""
    t = Tables(spark, tables_dir)
    warehouse = Warehouse(spark, run_dir(spark, "staging-lifecycle")).seed(t.channels)
    staged, report = [], []

    def refuse(ranked: DataFrame) -> None:
        staged.append(ranked.count())
        raise LoadRefused("stopped after staging")

    for run, check in ((1, refuse), (2, lambda ranked: staged.append(ranked.count()))):
        try:
            staged_load(warehouse, t.raw_hits, check)
        except LoadRefused:
            if run != 1:
                raise
        report.append((run, staged[-1], warehouse.videos().count(), tables_left(spark)))
    return spark.createDataFrame(report, "run INT, staged_rows BIGINT, fact_rows BIGINT, staging_left BIGINT")
