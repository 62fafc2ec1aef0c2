"""Single pipeline steps as jobs, so each step of the load can be run and
inspected on its own over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.functions.columns import cast_counts, publish_time, zero_fill_counts
from rankwatch.operators.clean import clean_rank, drop_missing_keys, keep_first_hit
from rankwatch.operators.extract import earliest_lookups, explode_hits, extract_hits, used_pages
from rankwatch.operators.quality import null_counts
from rankwatch.operators.staging import Staging
from rankwatch.schemas import FACT_COLS, RAW_COLS, SNAPSHOT
from rankwatch.session import run_dir, shared_dir
from rankwatch.sources import archive
from rankwatch.sources.tables import Tables

K = list(SNAPSHOT)


def scan_search_pages_job(spark, tables_dir: str) -> DataFrame:
    """Landed pages, read with the declared response schema."""
    return Tables(spark, tables_dir).search_pages


def scan_video_details_job(spark, tables_dir: str) -> DataFrame:
    """The earliest landed lookup of each date, video and part."""
    details = Tables(spark, tables_dir).video_details
    keys = ["date_extract", "video_id", "part"]
    first = details.groupBy(*keys).agg(F.min_by(F.struct("fetch_seq", "lookup_id", "response"), "fetch_seq").alias("_f"))
    return first.select(*keys, "_f.fetch_seq", "_f.lookup_id", F.col("_f.response.items").alias("items"))


def limit_page_chain_job(spark, tables_dir: str) -> DataFrame:
    """Pages a load follows, with their item counts and offsets."""
    pages = used_pages(Tables(spark, tables_dir).search_pages)
    return pages.select(*K, "page_no", "page_id", "n_items", "item_offset", "last_page")


def explode_hits_job(spark, tables_dir: str) -> DataFrame:
    """One row per search item of the used pages, numbered by page then item."""
    return explode_hits(used_pages(Tables(spark, tables_dir).search_pages))


def first_response_item_job(spark, tables_dir: str) -> DataFrame:
    """Fields of the first item of each video's earliest lookups; absent fields are null."""
    return earliest_lookups(Tables(spark, tables_dir).video_details)


def join_description_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract_hits(t.search_pages, t.video_details).select(*K, "pos", "video_id", "description")


def join_statistics_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract_hits(t.search_pages, t.video_details).select(
        *K, "pos", "video_id", "view_count", "like_count", "comment_count"
    )


def drop_missing_keys_job(spark, tables_dir: str) -> DataFrame:
    return drop_missing_keys(Tables(spark, tables_dir).raw_hits)


def dedup_videos_keep_first_job(spark, tables_dir: str) -> DataFrame:
    # Dealt out first: otherwise each task would sort its whole rows before and after the exchange.
    return keep_first_hit(drop_missing_keys(Tables(spark, tables_dir).raw_hits).repartition(*K))


def cast_counts_job(spark, tables_dir: str) -> DataFrame:
    """Raw counts as 64- and 32-bit integers; missing stays null, overflow fails."""
    raw = Tables(spark, tables_dir).raw_hits
    return cast_counts(raw.select(*K, "pos", "video_id", "view_count", "like_count", "comment_count"))


def fill_missing_counts_job(spark, tables_dir: str) -> DataFrame:
    return zero_fill_counts(cast_counts_job(spark, tables_dir))


def parse_timestamps_job(spark, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).raw_hits
    return raw.select(*K, "pos", "time_published", publish_time("time_published").alias("published_at"))


def project_video_fact_job(spark, tables_dir: str) -> DataFrame:
    return clean_rank(Tables(spark, tables_dir).raw_hits).select(*FACT_COLS)


def load_staging_job(spark, tables_dir: str) -> DataFrame:
    """Cleaned, ranked staging rows, written to a staging table and read back from it.

    The table is gone when the job returns; the rows stay as a checkpoint.
    """
    shared_dir(spark)
    with Staging(spark) as staging:
        return staging.ranked(clean_rank(Tables(spark, tables_dir).raw_hits)).checkpoint(eager=True)


def distinct_channels_job(spark, tables_dir: str) -> DataFrame:
    """Distinct (channel id, title) pairs of the cleaned hits."""
    return clean_rank(Tables(spark, tables_dir).raw_hits).select("channel_id", "channel_title").distinct()


def anti_join_new_channels_job(spark, tables_dir: str) -> DataFrame:
    """Channel ids of cleaned hits that the dimension does not hold yet."""
    t = Tables(spark, tables_dir)
    staged = clean_rank(t.raw_hits).select("channel_id").distinct()
    return staged.join(t.channels.select("channel_id"), "channel_id", "left_anti")


def check_not_null_job(spark, tables_dir: str) -> DataFrame:
    return null_counts(Tables(spark, tables_dir).videos)


def check_channel_pk_job(spark, tables_dir: str) -> DataFrame:
    """Channel ids that are null or repeated, with their row counts."""
    per_key = Tables(spark, tables_dir).channels.groupBy("channel_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_key.where(F.col("channel_id").isNull() | (F.col("rows") > 1))


def union_snapshots_job(spark, tables_dir: str) -> DataFrame:
    """Loaded fact rows followed by the cleaned archive, duplicates kept (UNION ALL)."""
    t = Tables(spark, tables_dir)
    return t.videos.select(*FACT_COLS).unionByName(clean_rank(t.raw_hits).select(*FACT_COLS))


def snapshot_name_job(spark, tables_dir: str) -> DataFrame:
    """The archive file name of each archived date, and the date read back from it."""
    days = Tables(spark, tables_dir).raw_hits.select("date_extract").distinct()
    named = days.withColumn("file_name", archive.archive_name())
    return named.withColumn("date_from_name", archive.date_of_archive_name(F.col("file_name")))


def read_csv_snapshot_job(spark, tables_dir: str) -> DataFrame:
    """Archive in the original ten-column layout and read it back in file order."""
    path = run_dir(spark, "ten-column") + "/archive"
    archive.write_ten_column_files(Tables(spark, tables_dir).raw_hits, path, "gzip")
    return archive.read_ten_column_files(spark, path)


def preview_head_job(spark, tables_dir: str) -> DataFrame:
    """The first five raw hits in snapshot and position order."""
    return Tables(spark, tables_dir).raw_hits.select(*RAW_COLS).orderBy(*K, "pos").limit(5)
