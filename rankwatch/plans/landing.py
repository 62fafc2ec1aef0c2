"""Reports on the crawl and the raw archive: completeness, lateness, lookups, text.

These read the landed pages, the lookups and the raw hits. Pages are grouped per
snapshot (bounded by the page cap); lookups are reduced to one row per
(date, video) with partial aggregates before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.functions.columns import has_padding, is_nfc, item_count, rank_band, utc_date
from rankwatch.operators.extract import DAILY_PAGE_CAP, explode_hits, used_pages
from rankwatch.schemas import SNAPSHOT, TEXT_COLS
from rankwatch.session import ensure_worker_imports
from rankwatch.sources.tables import Tables

K = list(SNAPSHOT)


def repeated_hits_in_snapshot(raw_hits: DataFrame) -> DataFrame:
    """Videos returned at more than one position of one archived response."""
    rows = raw_hits.where(F.col("video_id").isNotNull())
    repeats = rows.groupBy(*K, "video_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("pos").alias("first_pos"),
        F.sort_array(F.collect_list("pos")).alias("positions"),
    )
    return repeats.where(F.col("occurrences") > 1)


def non_video_results_by_position(raw_hits: DataFrame, page_size: int = 50) -> DataFrame:
    """Share of playlist and channel results per date and page-sized position band."""
    counts = raw_hits.groupBy("date_extract", rank_band("pos", page_size).alias("band")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("video_id").isNull()).alias("non_video"),
        F.count_if(F.col("video_id") == "").alias("empty_id"),
    )
    return counts.withColumn("share", F.col("non_video") / F.col("hits"))


def archive_text_profile(raw_hits: DataFrame, columns=TEXT_COLS) -> DataFrame:
    """Missing, empty, NA, padded, multi-line and non-NFC values per date and text column."""
    long = raw_hits.select("date_extract", *columns).unpivot(
        ["date_extract"], list(columns), "column_name", "value"
    )
    return long.groupBy("date_extract", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == "").alias("empties"),
        F.count_if(F.col("value") == "NA").alias("na_text"),
        F.count_if(has_padding("value")).alias("padded"),
        F.count_if(F.col("value").rlike("[\n\r]")).alias("multiline"),
        F.count_if(~is_nfc("value")).alias("not_nfc"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
    )


def landing_lateness(pages: DataFrame) -> DataFrame:
    """How late pages landed after their snapshot date, and how many landed twice."""
    delay = F.datediff(utc_date("landed_at"), F.col("date_extract"))
    rows = pages.select(*K, "page_no", delay.alias("delay_days"))
    per_day = rows.groupBy("date_extract").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("query", "region").alias("snapshots"),
        F.count_if(F.col("delay_days") > 1).alias("late_pages"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )
    distinct_pages = rows.select(*K, "page_no").distinct().groupBy("date_extract").agg(
        F.count(F.lit(1)).alias("_distinct")
    )
    return per_day.join(distinct_pages, "date_extract").select(
        "date_extract", "pages", "snapshots", "late_pages", "max_delay_days",
        (F.col("pages") - F.col("_distinct")).alias("copies"),
    )


def crawl_completeness(pages: DataFrame, max_pages: int = DAILY_PAGE_CAP) -> DataFrame:
    """How complete each landed snapshot's page chain is, and what a load would ignore."""
    landed = pages.groupBy(*K).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_distinct("page_no").alias("distinct_pages"),
    )
    used = used_pages(pages, max_pages).groupBy(*K).agg(
        F.count(F.lit(1)).cast("int").alias("used_pages"),
        F.sum("n_items").alias("items"),
        F.max("last_page").alias("chain_ended"),
    )
    out = landed.join(used, K, "left")
    return out.select(
        *K, "landed", "distinct_pages",
        F.coalesce("used_pages", F.lit(0)).alias("used_pages"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("chain_ended", F.lit(False)).alias("chain_ended"),
        (F.col("distinct_pages") - F.coalesce("used_pages", F.lit(0))).alias("ignored_pages"),
        (F.col("landed") - F.col("distinct_pages")).alias("copies"),
    )


def detail_coverage(pages: DataFrame, details: DataFrame, max_pages: int = DAILY_PAGE_CAP) -> DataFrame:
    """Per date: hits without usable lookups, and lookups beyond the first of each video part."""
    hits = explode_hits(used_pages(pages, max_pages)).select(
        "date_extract", "video_id", F.coalesce(F.length("video_id") > 0, F.lit(False)).alias("_video")
    )
    empty = item_count("response.items") == 0
    parts = details.select("date_extract", "video_id", "part", "fetch_seq", empty.alias("_empty")).groupBy(
        "date_extract", "video_id"
    ).agg(
        F.count_if(F.col("part") == "snippet").alias("_snippets"),
        F.count_if(F.col("part") == "statistics").alias("_stats"),
        F.expr("min_by(_empty, fetch_seq) FILTER (WHERE part = 'snippet')").alias("_snippet_empty"),
        F.expr("min_by(_empty, fetch_seq) FILTER (WHERE part = 'statistics')").alias("_stats_empty"),
    )
    # Hits without a video id never match a lookup; they skip the join.
    joined = hits.where("_video").join(parts, ["date_extract", "video_id"], "left").unionByName(
        hits.where(~F.col("_video")), allowMissingColumns=True
    )
    video = F.col("_video")
    coverage = joined.groupBy("date_extract").agg(
        F.count_if(video).alias("video_hits"),
        F.count_if(video & (F.coalesce(F.col("_snippets"), F.lit(0)) == 0)).alias("no_snippet"),
        F.count_if(video & (F.coalesce(F.col("_stats"), F.lit(0)) == 0)).alias("no_statistics"),
        F.count_if(
            video & (F.coalesce(F.col("_snippet_empty"), F.lit(False)) | F.coalesce(F.col("_stats_empty"), F.lit(False)))
        ).alias("empty_items"),
    )
    extra = details.groupBy("date_extract").agg(
        (F.count(F.lit(1)) - F.count_distinct("video_id", "part")).alias("extra_lookups")
    )
    return coverage.join(extra, "date_extract", "left").select(
        "date_extract", "video_hits", "no_snippet", "no_statistics", "empty_items",
        F.coalesce("extra_lookups", F.lit(0)).alias("extra_lookups"),
    )


# Jobs over a tables folder.

def repeated_hits_in_snapshot_job(spark, tables_dir: str) -> DataFrame:
    return repeated_hits_in_snapshot(Tables(spark, tables_dir).raw_hits)


def non_video_results_by_position_job(spark, tables_dir: str) -> DataFrame:
    return non_video_results_by_position(Tables(spark, tables_dir).raw_hits)


def archive_text_profile_job(spark, tables_dir: str) -> DataFrame:
    ensure_worker_imports(spark)
    return archive_text_profile(Tables(spark, tables_dir).raw_hits)


def landing_lateness_job(spark, tables_dir: str) -> DataFrame:
    return landing_lateness(Tables(spark, tables_dir).search_pages)


def crawl_completeness_job(spark, tables_dir: str) -> DataFrame:
    return crawl_completeness(Tables(spark, tables_dir).search_pages)


def detail_coverage_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return detail_coverage(t.search_pages, t.video_details)
