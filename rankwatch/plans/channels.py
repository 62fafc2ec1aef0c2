"""Channel reports: daily share of top slots, weekly summaries, leadership and titles.

Channel-level grouping is skewed by design (one channel holds about a tenth of
all hits), so every channel report is a partial (map-side) aggregate: the
dominant channel is combined inside each task before the exchange and never
reaches one task row by row. No window partitions by channel alone except over
rows already reduced to one per channel and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import blank_trim, nfc, week_start
from rankwatch.operators.facts import fact_rows
from rankwatch.schemas import SEARCH, SNAPSHOT
from rankwatch.session import ensure_worker_imports
from rankwatch.sources.tables import Tables

S = list(SEARCH)
K = list(SNAPSHOT)
TOP_N = 100


def channel_daily_share(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each channel's share of a day's top-``n`` slots, plain and weighted by 1/rank."""
    rows = fact_rows(videos.where(F.col("rank") <= n), [*K, "rank", "video_id", "channel_id"], cluster_by=None)
    per_channel = rows.groupBy("channel_id", "date_extract").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum(1.0 / F.col("rank")).alias("_weight"),
    )
    per_day = per_channel.groupBy("date_extract").agg(
        F.sum("slots").alias("_day_slots"), F.sum("_weight").alias("_day_weight")
    )
    return per_channel.join(per_day, "date_extract").select(
        "channel_id", "date_extract", "slots",
        (F.col("slots") / F.col("_day_slots")).alias("slot_share"),
        (F.col("_weight") / F.col("_day_weight")).alias("weighted_share"),
    )


def weekly_channel_summary(videos: DataFrame) -> DataFrame:
    """Per channel and week: searches reached, days present, videos, best and mean best rank."""
    rows = videos.select("channel_id", *K, "video_id", "rank").withColumn("week", week_start())
    per_snapshot = rows.groupBy("channel_id", "week", *K).agg(F.min("rank").alias("_best"))
    summary = per_snapshot.groupBy("channel_id", "week").agg(
        F.count_distinct(*S).alias("searches"),
        F.count_distinct("date_extract").alias("days_present"),
        F.min("_best").alias("best_rank"),
        F.avg("_best").alias("avg_best_rank"),
    )
    distinct_videos = rows.groupBy("channel_id", "week").agg(F.count_distinct("video_id").alias("videos"))
    return summary.join(distinct_videos, ["channel_id", "week"]).select(
        "channel_id", "week", "searches", "days_present", "videos", "best_rank", "avg_best_rank"
    )


def channel_daily_leadership(videos: DataFrame) -> DataFrame:
    """Per channel and day: searches it leads at rank 1 and searches it places in the top 10."""
    top = videos.where(F.col("rank") <= 10).select("channel_id", *K, "video_id", "rank")
    per_search = top.groupBy("channel_id", *K).agg(F.min("rank").alias("_best"))
    counts = per_search.groupBy("channel_id", "date_extract").agg(
        F.count_if(F.col("_best") == 1).alias("leads"),
        F.count(F.lit(1)).alias("top10"),
    )
    distinct_videos = top.groupBy("channel_id", "date_extract").agg(
        F.count_distinct("video_id").alias("top10_videos")
    )
    return counts.join(distinct_videos, ["channel_id", "date_extract"]).select(
        "channel_id", "date_extract", "leads", "top10", "top10_videos"
    )


def _normal_title(c):
    return blank_trim(nfc(c))


def channel_title_drift(raw_hits: DataFrame, channels: DataFrame) -> DataFrame:
    """Titles seen in archived hits that differ from the dimension's title.

    Hits are reduced to one row per (channel, observed title) before meeting the
    dimension, and the Unicode comparison runs only on those few rows.
    """
    observed = (
        raw_hits.where(F.col("channel_id").isNotNull() & F.col("channel_title").isNotNull())
        .groupBy("channel_id", F.col("channel_title").alias("observed_title"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.min("date_extract").alias("first_seen"),
            F.max("date_extract").alias("last_seen"),
        )
    )
    dims = channels.select("channel_id", F.col("channel_title").alias("dimension_title"))
    drift = observed.join(dims, "channel_id", "inner").where(
        ~F.col("observed_title").eqNullSafe(F.col("dimension_title"))
    )
    cosmetic = F.coalesce(_normal_title("observed_title") == _normal_title("dimension_title"), F.lit(False))
    return drift.select(
        "channel_id", "observed_title", "dimension_title", "hits", "first_seen", "last_seen",
        cosmetic.alias("cosmetic"),
    )


def daily_titles(raw_hits: DataFrame) -> DataFrame:
    """A channel's title on each date: its first row by (query, region, pos), normalised."""
    first = (
        raw_hits.where(F.col("channel_id").isNotNull() & F.col("channel_title").isNotNull())
        .groupBy("channel_id", "date_extract")
        .agg(F.min_by("channel_title", F.struct("query", "region", "pos")).alias("channel_title"))
    )
    return first.withColumn("channel_title", _normal_title("channel_title"))


def title_versions(daily: DataFrame) -> DataFrame:
    """Collapse (channel, date, title) rows into versions with validity intervals."""
    w = Window.partitionBy("channel_id").orderBy("date_extract")
    changed = F.coalesce(F.lag("channel_title").over(w) != F.col("channel_title"), F.lit(True))
    runs = daily.withColumn("_version", F.sum(changed.cast("int")).over(w))
    versions = runs.groupBy("channel_id", "_version").agg(
        F.first("channel_title").alias("channel_title"), F.min("date_extract").alias("valid_from")
    )
    v = Window.partitionBy("channel_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(v)
    return versions.select(
        "channel_id", "channel_title", "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"), nxt.isNull().alias("is_current"),
    )


def channel_title_versions(raw_hits: DataFrame) -> DataFrame:
    """Dated history of each channel's title: one row per version."""
    return title_versions(daily_titles(raw_hits))


def merge_title_history(history: DataFrame, archived_hits: DataFrame, new_hits: DataFrame) -> DataFrame:
    """Bring a title history up to date with newly archived hits.

    Channels seen in ``new_hits`` are rebuilt from all their archived days (which include
    the new ones), so a day that arrives late can also split an older version. The
    history of other channels stays as it is.
    """
    seen = new_hits.select("channel_id").distinct()
    rebuilt = channel_title_versions(archived_hits.join(seen, "channel_id", "left_semi"))
    return history.join(seen, "channel_id", "left_anti").unionByName(rebuilt)


# Jobs over a tables folder.

def channel_daily_share_job(spark, tables_dir: str) -> DataFrame:
    return channel_daily_share(Tables(spark, tables_dir).videos)


def weekly_channel_summary_job(spark, tables_dir: str) -> DataFrame:
    return weekly_channel_summary(Tables(spark, tables_dir).videos)


def channel_daily_leadership_job(spark, tables_dir: str) -> DataFrame:
    return channel_daily_leadership(Tables(spark, tables_dir).videos)


def channel_title_drift_job(spark, tables_dir: str) -> DataFrame:
    ensure_worker_imports(spark)
    t = Tables(spark, tables_dir)
    return channel_title_drift(t.raw_hits, t.channels)


def channel_title_versions_job(spark, tables_dir: str) -> DataFrame:
    ensure_worker_imports(spark)
    return channel_title_versions(Tables(spark, tables_dir).raw_hits)
