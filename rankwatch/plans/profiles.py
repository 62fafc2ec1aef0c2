"""Whole-period profiles of the fact table: coverage rollup, rank bands, title terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.functions.columns import age_days, html_unescape_basic, nfc, rank_band
from rankwatch.operators.facts import fact_rows
from rankwatch.schemas import SNAPSHOT
from rankwatch.session import ensure_worker_imports
from rankwatch.sources.tables import Tables

K = list(SNAPSHOT)
# grouping_id of rollup(query, region, date_extract) -> level (columns rolled up).
_LEVELS = {0: 0, 1: 1, 3: 2, 7: 3}


def coverage_rollup(videos: DataFrame) -> DataFrame:
    """Snapshots, rows, videos, channels and dates per snapshot, search, query and overall.

    One ROLLUP over the distinct fact rows gives all four levels in a single
    aggregation instead of four scans.
    """
    rows = fact_rows(videos, [*K, "video_id", "channel_id"], cluster_by=None)
    level = F.grouping_id()
    out = rows.rollup(*K).agg(
        level.alias("_gid"),
        F.count_distinct(*K).alias("snapshots"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
        F.min("date_extract").alias("first_date"),
        F.max("date_extract").alias("last_date"),
    )
    mapping = F.create_map(*[F.lit(x) for kv in _LEVELS.items() for x in kv])
    return out.select(
        mapping[F.col("_gid")].cast("int").alias("level"), *K,
        "snapshots", "fact_rows", "videos", "channels", "first_date", "last_date",
    )


def rank_band_profile(videos: DataFrame, width: int = 10) -> DataFrame:
    """Mean views, likes, comments and age per day and band of ``width`` ranks."""
    rows = fact_rows(
        videos, [*K, "rank", "video_id", "view_count", "like_count", "comment_count", "time_published"], cluster_by=None
    )
    rows = rows.withColumns({"band": rank_band("rank", width), "_age": age_days()})
    return rows.groupBy("date_extract", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("view_count").alias("avg_views"),
        F.avg("like_count").alias("avg_likes"),
        F.avg("comment_count").alias("avg_comments"),
        F.avg("_age").alias("avg_age_days"),
        F.try_divide(F.count_if(F.col("comment_count") == 0), F.count("comment_count")).alias("zero_comment_share"),
    )


def title_terms(title) -> F.Column:
    """Distinct lower-case NFC terms of a search title (letters and digits only)."""
    text = F.lower(nfc(html_unescape_basic(title)))
    return F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{Nd}]+"), lambda t: F.length(t) > 0))


def title_term_lift(videos: DataFrame, top: int = 10) -> DataFrame:
    """Title terms over-represented in the top ``top`` compared with all ranked rows.

    Rows are first counted per distinct title, so terms are extracted once per
    title rather than once per daily appearance.
    """
    rows = fact_rows(videos.where(F.col("title").isNotNull()), [*K, "rank", "video_id", "title"], cluster_by=None)
    per_title = rows.groupBy("title").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("rank") <= top).alias("_top")
    )
    totals = per_title.agg(F.sum("_rows").alias("all"), F.sum("_top").alias("top"))
    all_rows, top_rows = totals.select("all").scalar(), totals.select("top").scalar()
    terms = per_title.select(F.explode(title_terms("title")).alias("term"), "_rows", "_top")
    per_term = terms.groupBy("term").agg(F.sum("_rows").alias("rows"), F.sum("_top").alias("top_rows"))
    lift = F.try_divide(F.try_divide("top_rows", F.lit(top_rows)), F.try_divide("rows", F.lit(all_rows)))
    return per_term.select("term", "rows", "top_rows", lift.alias("lift"))


# Jobs over a tables folder.

def coverage_rollup_job(spark, tables_dir: str) -> DataFrame:
    return coverage_rollup(Tables(spark, tables_dir).videos)


def rank_band_profile_job(spark, tables_dir: str) -> DataFrame:
    return rank_band_profile(Tables(spark, tables_dir).videos)


def title_term_lift_job(spark, tables_dir: str) -> DataFrame:
    ensure_worker_imports(spark)
    return title_term_lift(Tables(spark, tables_dir).videos)
