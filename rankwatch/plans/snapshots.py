"""Reports within one snapshot: which channels and videos hold a search's places.

Every report groups or windows by the snapshot key (query, region, date_extract).
A snapshot is one search's results for one day and is bounded by the crawl's
page cap, so these windows never see a partition that grows with the data.
View counts are running totals on that day and are never summed across days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import age_days
from rankwatch.functions.stats import average_rank, pearson
from rankwatch.operators.facts import distinct_rows, fact_rows, snapshot_videos
from rankwatch.schemas import FACT_COLS, SNAPSHOT
from rankwatch.session import ensure_worker_imports
from rankwatch.sources.tables import Tables

K = list(SNAPSHOT)
TOP_N = 100


def videos_with_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Each distinct fact row labelled with its channel's title; unknown channels drop out."""
    return distinct_rows(videos.select(*FACT_COLS)).join(channels, "channel_id", "inner").select(
        *FACT_COLS, "channel_title"
    )


def top_channel_popularity(videos: DataFrame, channels: DataFrame, n: int = TOP_N) -> DataFrame:
    """Channels holding a snapshot's top ``n``: best rank, distinct videos and total views."""
    rows = fact_rows(videos.where(F.col("rank") <= n), [*K, "channel_id", "rank", "video_id", "view_count"])
    popularity = rows.groupBy(*K, "channel_id").agg(
        F.min("rank").alias("best_rank"),
        F.count_distinct("video_id").alias("videos"),
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("total_views"),
    )
    return (
        popularity.join(channels, "channel_id", "left")
        .select(*K, "channel_id", "channel_title", "best_rank", "videos", "total_views")
        .orderBy(*K, "best_rank", "channel_id")
    )


def video_age_at_extract(videos: DataFrame) -> DataFrame:
    """Calendar days between a video's publish date and its snapshot date."""
    rows = fact_rows(videos, [*K, "rank", "video_id", "time_published"])
    return rows.select(*K, "rank", "video_id", age_days().alias("age_days"))


def adjacent_rank_comparison(videos: DataFrame) -> DataFrame:
    """Each fact row against the row ranked just above it (rank - 1) in its snapshot.

    Of several rows with one rank, the first by video id, then most views, then latest
    publish time counts. One window in that order finds, for the first row of every rank,
    the first row of the previous rank, and spreads it over the rank's other rows;
    both steps share one exchange and one sort.
    """
    rows = fact_rows(videos, [*K, "rank", "video_id", "view_count", "time_published"])
    order = Window.partitionBy(*K).orderBy(
        "rank", "video_id", F.desc_nulls_last("view_count"), F.desc_nulls_last("time_published")
    )
    head = F.struct("rank", "video_id", "view_count", "time_published")
    is_first = F.coalesce(F.lag("rank").over(order) != F.col("rank"), F.lit(True))
    rows = rows.withColumn("_first", F.when(is_first, head))
    prev_first = F.last("_first", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_above", F.when(is_first, prev_first))
    rows = rows.withColumn(
        "_above", F.last("_above", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    adjacent = F.col("_above.rank") == F.col("rank") - 1

    def above(field):
        return F.when(adjacent, F.col(f"_above.{field}"))

    return rows.select(
        *K, "rank", "video_id",
        above("video_id").alias("above_video_id"),
        (F.col("view_count") - above("view_count")).alias("view_diff"),
        (F.col("time_published") > above("time_published")).alias("is_newer"),
    )


def channel_views_vs_position(videos: DataFrame) -> DataFrame:
    """Each channel's total views in a snapshot, its best rank, and its place by views."""
    rows = fact_rows(videos, [*K, "channel_id", "rank", "view_count"])
    per_channel = rows.groupBy(*K, "channel_id").agg(
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("total_views"),
        F.min("rank").alias("best_rank"),
    )
    place = F.rank().over(Window.partitionBy(*K).orderBy(F.desc("total_views")))
    return per_channel.withColumn("views_rank", place.cast("int"))


def channel_search_presence(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Videos per channel in the top ``n`` and in the whole search, with the most
    present channel and the rank-1 owner flagged.

    Minimum and distinct counts do not change with repeated rows, so no
    row-level de-duplication is needed.
    """
    per_video = videos.groupBy(*K, "channel_id", "video_id").agg(F.min("rank").alias("rank"))
    per_channel = per_video.groupBy(*K, "channel_id").agg(
        F.count_if(F.col("rank") <= n).alias("in_top_n"),
        F.count(F.lit(1)).alias("in_search"),
        F.min("rank").alias("best_rank"),
    )
    snapshot = Window.partitionBy(*K)
    most = F.row_number().over(snapshot.orderBy(F.desc("in_top_n"), "best_rank", "channel_id")) == 1
    leader = F.min(F.when(F.col("best_rank") == 1, F.col("channel_id"))).over(snapshot)
    return per_channel.select(
        *K, "channel_id", "in_top_n", "in_search", "best_rank",
        most.alias("is_most_present"),
        F.coalesce(leader == F.col("channel_id"), F.lit(False)).alias("is_leader"),
    )


ATTRIBUTES = ("views", "likes", "comments", "age_days")


def attribute_rows(videos: DataFrame) -> DataFrame:
    """Distinct fact rows unpivoted to (snapshot, rank, attribute, value), nulls dropped."""
    rows = fact_rows(videos, [*K, "rank", "view_count", "like_count", "comment_count", "time_published"])
    wide = rows.select(
        *K, F.col("rank").cast("double").alias("rank"),
        F.col("view_count").cast("double").alias("views"),
        F.col("like_count").cast("double").alias("likes"),
        F.col("comment_count").cast("double").alias("comments"),
        age_days().cast("double").alias("age_days"),
    )
    long = wide.unpivot([*K, "rank"], list(ATTRIBUTES), "attribute", "value")
    return long.where(F.col("value").isNotNull())


def rank_attribute_correlation(videos: DataFrame) -> DataFrame:
    """Pearson and Spearman correlation of rank with each attribute, per snapshot.

    Every snapshot gets a row for every attribute; an attribute that is null on
    all of a snapshot's rows has n = 0 and null correlations.
    """
    group = [*K, "attribute"]
    rows = attribute_rows(videos)
    rows = rows.withColumns({
        "_rank_pos": average_rank("rank", group),
        "_value_pos": average_rank("value", group),
    })
    stats = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        pearson("rank", "value").alias("pearson"),
        pearson("_rank_pos", "_value_pos").alias("spearman"),
    )
    grid = videos.select(*K).distinct().select(
        *K, F.explode(F.array(*[F.lit(a) for a in ATTRIBUTES])).alias("attribute")
    )
    return grid.join(stats, group, "left").select(
        *group, F.coalesce("n", F.lit(0)).alias("n"), "pearson", "spearman"
    )


def most_viewed_per_snapshot(videos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos of each snapshot (ties share a place) with their rank."""
    per_video = snapshot_videos(videos.where(F.col("view_count").isNotNull()), ["view_count"])
    place = F.rank().over(Window.partitionBy(*K).orderBy(F.desc("view_count")))
    return (
        per_video.withColumn("views_place", place.cast("int"))
        .where(F.col("views_place") <= k)
        .select(*K, "video_id", "view_count", "views_place", "rank")
    )


def snapshot_depth_report(videos: DataFrame) -> DataFrame:
    """Rows, deepest rank, videos, channels and the largest channel's share per snapshot."""
    rows = fact_rows(videos, [*K, "rank", "video_id", "channel_id"])
    per_channel = rows.groupBy(*K, "channel_id").agg(F.count(F.lit(1)).alias("_rows"))
    biggest = per_channel.groupBy(*K).agg(F.max("_rows").alias("_top_rows"))
    depth = rows.groupBy(*K).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.max("rank").alias("max_rank"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
    )
    return depth.join(biggest, K, "left").select(
        *K, "fact_rows", "max_rank", "videos", "channels",
        (F.coalesce(F.col("_top_rows"), F.lit(0)) / F.col("fact_rows")).alias("top_channel_share"),
    )


def fresh_content_share(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Share of a snapshot's top ``n`` published in the last 7 and 30 days, and the median age."""
    rows = fact_rows(
        videos.where((F.col("rank") <= n) & F.col("time_published").isNotNull()),
        [*K, "rank", "video_id", "time_published"],
    ).withColumn("age_days", age_days())
    out = rows.groupBy(*K).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("age_days") <= 6).alias("fresh_7"),
        F.count_if(F.col("age_days") <= 29).alias("fresh_30"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY age_days)").cast("int").alias("median_age_days"),
    )
    return out.select(
        *K, "rows", "fresh_7", "fresh_30",
        (F.col("fresh_7") / F.col("rows")).alias("share_7"),
        (F.col("fresh_30") / F.col("rows")).alias("share_30"),
        "median_age_days",
    )


def engagement_by_rank(videos: DataFrame) -> DataFrame:
    """Like and comment rates per view, and each row's place by like rate in its snapshot."""
    rows = fact_rows(videos, [*K, "rank", "video_id", "view_count", "like_count", "comment_count"])

    def rate(c):
        return F.try_divide(F.col(c).cast("double"), F.col("view_count").cast("double"))

    rows = rows.withColumns({"like_rate": rate("like_count"), "comment_rate": rate("comment_count")})
    place = F.rank().over(Window.partitionBy(*K).orderBy(F.desc_nulls_last("like_rate")))
    return rows.select(
        *K, "rank", "video_id", "like_rate", "comment_rate",
        F.when(F.col("like_rate").isNotNull(), place).cast("int").alias("like_rate_place"),
    )


DISCORDANCE_SCHEMA = (
    "query STRING, region STRING, date_extract DATE, pairs BIGINT, concordant BIGINT, "
    "discordant BIGINT, tied BIGINT, tau DOUBLE"
)


def _pair_counts(ranks: np.ndarray, views: np.ndarray) -> tuple[int, int, int, int]:
    """(pairs, concordant, discordant, tied) of one snapshot in O(n log n).

    Discordant pairs (better rank, fewer views) are counted with a Fenwick tree
    over view positions while walking ranks in ascending order, one rank group at
    a time so that equal ranks never pair.
    """
    n = len(ranks)
    pairs = n * (n - 1) // 2
    if n < 2:
        return pairs, 0, 0, 0

    def same(*cols):
        _, counts = np.unique(np.stack(cols, axis=1), axis=0, return_counts=True)
        return int((counts * (counts - 1) // 2).sum())

    different_rank = pairs - same(ranks)
    tied = same(views) - same(ranks, views)
    levels = np.unique(views)
    slot = np.searchsorted(levels, views) + 1
    tree = np.zeros(len(levels) + 1, dtype=np.int64)
    order = np.lexsort((views, ranks))
    discordant = 0
    i = 0
    while i < n:
        j = i
        while j < n and ranks[order[j]] == ranks[order[i]]:
            j += 1
        for idx in order[i:j]:
            s = int(slot[idx]) - 1
            while s > 0:
                discordant += int(tree[s])
                s -= s & -s
        for idx in order[i:j]:
            s = int(slot[idx])
            while s <= len(levels):
                tree[s] += 1
                s += s & -s
        i = j
    concordant = different_rank - tied - discordant
    return pairs, concordant, discordant, tied


def _discordance(pdf: pd.DataFrame) -> pd.DataFrame:
    pairs, conc, disc, tied = _pair_counts(pdf["rank"].to_numpy(), pdf["view_count"].to_numpy())
    return pd.DataFrame({
        "query": [pdf["query"].iloc[0]], "region": [pdf["region"].iloc[0]],
        "date_extract": [pdf["date_extract"].iloc[0]],
        "pairs": [pairs], "concordant": [conc], "discordant": [disc], "tied": [tied],
        "tau": [(conc - disc) / pairs if pairs else None],
    })


def rank_view_discordance(videos: DataFrame) -> DataFrame:
    """Pairwise concordance of rank and views per snapshot (Kendall's tau-a).

    Counting dominating pairs needs a sorted sweep, which windows cannot express;
    each snapshot (bounded by the page cap) goes to one pandas call that counts in
    O(n log n) without forming pairs.
    """
    per_video = snapshot_videos(videos.where(F.col("view_count").isNotNull()), ["view_count"])
    return per_video.groupBy(*K).applyInPandas(_discordance, DISCORDANCE_SCHEMA)


# Jobs over a tables folder.

def videos_with_channels_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return videos_with_channels(t.videos, t.channels)


def top_channel_popularity_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_channel_popularity(t.videos, t.channels)


def video_age_at_extract_job(spark, tables_dir: str) -> DataFrame:
    return video_age_at_extract(Tables(spark, tables_dir).videos)


def adjacent_rank_comparison_job(spark, tables_dir: str) -> DataFrame:
    return adjacent_rank_comparison(Tables(spark, tables_dir).videos)


def channel_views_vs_position_job(spark, tables_dir: str) -> DataFrame:
    return channel_views_vs_position(Tables(spark, tables_dir).videos)


def channel_search_presence_job(spark, tables_dir: str) -> DataFrame:
    return channel_search_presence(Tables(spark, tables_dir).videos)


def rank_attribute_correlation_job(spark, tables_dir: str) -> DataFrame:
    return rank_attribute_correlation(Tables(spark, tables_dir).videos)


def most_viewed_per_snapshot_job(spark, tables_dir: str) -> DataFrame:
    return most_viewed_per_snapshot(Tables(spark, tables_dir).videos)


def snapshot_depth_report_job(spark, tables_dir: str) -> DataFrame:
    return snapshot_depth_report(Tables(spark, tables_dir).videos)


def fresh_content_share_job(spark, tables_dir: str) -> DataFrame:
    return fresh_content_share(Tables(spark, tables_dir).videos)


def engagement_by_rank_job(spark, tables_dir: str) -> DataFrame:
    return engagement_by_rank(Tables(spark, tables_dir).videos)


def rank_view_discordance_job(spark, tables_dir: str) -> DataFrame:
    ensure_worker_imports(spark)
    return rank_view_discordance(Tables(spark, tables_dir).videos)
