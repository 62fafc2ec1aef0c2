"""Reports that follow videos and searches across days.

A search is (query, region); its snapshots are the dates on which it has fact
rows. Day-to-day comparisons join each snapshot to its predecessor through a
small per-search calendar (one row per snapshot) instead of windowing over hits,
and windows that do run over a video's history partition by (search, video), whose
size is bounded by the number of days, never by the number of searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import week_start
from rankwatch.functions.stats import pearson
from rankwatch.operators.clean import clean_rank
from rankwatch.operators.facts import snapshot_videos
from rankwatch.schemas import SEARCH, SNAPSHOT
from rankwatch.sources.tables import Tables

S = list(SEARCH)
K = list(SNAPSHOT)
TOP_N = 100


def search_calendar(videos: DataFrame) -> DataFrame:
    """One row per snapshot with the search's previous and next snapshot dates."""
    snaps = videos.select(*K).distinct()
    w = Window.partitionBy(*S).orderBy("date_extract")
    return snaps.select(
        *K,
        F.lag("date_extract").over(w).alias("prev_date"),
        F.lead("date_extract").over(w).alias("next_date"),
    )


def _as_of_next(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Re-key rows of each snapshot to the search's next snapshot date."""
    nxt = calendar.where(F.col("next_date").isNotNull()).select(*K, "next_date")
    return (
        rows.join(nxt, K, "inner")
        .drop("date_extract")
        .withColumnRenamed("next_date", "date_extract")
    )


def rank_day_over_day(videos: DataFrame) -> DataFrame:
    """Each video's rank and views against its previous appearance in the same search."""
    per_video = snapshot_videos(videos, ["view_count"])
    w = Window.partitionBy(*S, "video_id").orderBy("date_extract")
    prev_rank = F.lag("rank").over(w)
    return per_video.select(
        *S, "video_id", "date_extract", "rank",
        prev_rank.alias("prev_rank"),
        (prev_rank - F.col("rank")).alias("rank_gain"),
        (F.col("view_count") - F.lag("view_count").over(w)).alias("view_gain"),
        F.datediff("date_extract", F.lag("date_extract").over(w)).alias("gap_days"),
    )


def top_n_churn(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Videos entering, leaving and staying in a search's top ``n`` between snapshots."""
    calendar = search_calendar(videos)
    top = videos.where(F.col("rank") <= n).select(*K, "video_id").distinct()
    current = top.withColumn("_now", F.lit(True))
    previous = _as_of_next(top, calendar).withColumn("_before", F.lit(True))
    both = current.join(previous, [*K, "video_id"], "full")
    counts = both.groupBy(*K).agg(
        F.count_if(F.col("_now") & F.col("_before").isNull()).alias("entered"),
        F.count_if(F.col("_before") & F.col("_now").isNull()).alias("dropped"),
        F.count_if(F.col("_now") & F.col("_before")).alias("stayed"),
    )
    out = calendar.where(F.col("prev_date").isNotNull()).join(counts, K, "left")
    out = out.fillna(0, ["entered", "dropped", "stayed"])
    total = F.col("entered") + F.col("dropped") + F.col("stayed")
    return out.select(
        *K, "prev_date", "entered", "dropped", "stayed",
        F.try_divide(F.col("stayed").cast("double"), total).alias("jaccard"),
    )


def rank_shift_correlation(videos: DataFrame) -> DataFrame:
    """Mean absolute rank shift and rank correlation of videos common to consecutive snapshots."""
    calendar = search_calendar(videos)
    per_video = snapshot_videos(videos)
    previous = _as_of_next(per_video.withColumnRenamed("rank", "prev_rank"), calendar)
    common = per_video.join(previous, [*K, "video_id"], "inner")
    stats = common.groupBy(*K).agg(
        F.count(F.lit(1)).alias("common"),
        F.avg(F.abs(F.col("rank") - F.col("prev_rank"))).alias("mean_abs_shift"),
        pearson(F.col("rank").cast("double"), F.col("prev_rank").cast("double")).alias("rank_corr"),
    )
    out = calendar.where(F.col("prev_date").isNotNull()).join(stats, K, "left")
    return out.select(
        *K, "prev_date", F.coalesce("common", F.lit(0)).alias("common"), "mean_abs_shift", "rank_corr"
    )


def cross_region_overlap(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top-``n`` overlap of one query between every two regions on the same day.

    Region pairs come from the snapshots of a (query, day), a group bounded by the
    number of region codes; shared videos are counted per video, so no pair of
    videos is ever formed.
    """
    snaps = videos.select("query", "date_extract", "region").distinct()
    top = videos.where(F.col("rank") <= n).select("query", "date_extract", "region", "video_id").distinct()
    sizes = top.groupBy("query", "date_extract", "region").agg(F.count(F.lit(1)).alias("_size"))
    a, b = snaps.alias("a"), snaps.alias("b")
    pairs = a.join(
        b, (F.col("a.query") == F.col("b.query")) & (F.col("a.date_extract") == F.col("b.date_extract"))
        & (F.col("a.region") < F.col("b.region"))
    ).select(
        F.col("a.query").alias("query"), F.col("a.date_extract").alias("date_extract"),
        F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b"),
    )
    ta, tb = top.alias("ta"), top.alias("tb")
    shared = ta.join(
        tb, (F.col("ta.query") == F.col("tb.query")) & (F.col("ta.date_extract") == F.col("tb.date_extract"))
        & (F.col("ta.video_id") == F.col("tb.video_id")) & (F.col("ta.region") < F.col("tb.region"))
    ).groupBy(
        F.col("ta.query").alias("query"), F.col("ta.date_extract").alias("date_extract"),
        F.col("ta.region").alias("region_a"), F.col("tb.region").alias("region_b"),
    ).agg(F.count(F.lit(1)).alias("shared"))
    size_a = sizes.select("query", "date_extract", F.col("region").alias("region_a"), F.col("_size").alias("_a"))
    size_b = sizes.select("query", "date_extract", F.col("region").alias("region_b"), F.col("_size").alias("_b"))
    keys = ["query", "date_extract", "region_a", "region_b"]
    out = (
        pairs.join(shared, keys, "left")
        .join(size_a, ["query", "date_extract", "region_a"], "left")
        .join(size_b, ["query", "date_extract", "region_b"], "left")
        .fillna(0, ["shared", "_a", "_b"])
    )
    union = F.col("_a") + F.col("_b") - F.col("shared")
    return out.select(
        *keys, "shared", union.alias("union_size"),
        F.try_divide(F.col("shared").cast("double"), union).alias("jaccard"),
    )


def video_query_reach(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per video and day: searches, queries and regions showing it in their top ``n``."""
    per_search = (
        videos.where(F.col("rank") <= n)
        .groupBy("video_id", "date_extract", *S)
        .agg(F.min("rank").alias("rank"))
    )
    return per_search.groupBy("video_id", "date_extract").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("query").alias("queries"),
        F.count_distinct("region").alias("regions"),
        F.min("rank").alias("best_rank"),
        F.count_if(F.col("rank") <= 10).alias("top10_searches"),
    )


def video_search_lifetime(videos: DataFrame) -> DataFrame:
    """First and last day, days present and rank range of each video in each search."""
    per_video = snapshot_videos(videos)
    return per_video.groupBy(*S, "video_id").agg(
        F.min("date_extract").alias("first_date"),
        F.max("date_extract").alias("last_date"),
        F.count(F.lit(1)).alias("days_present"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.avg("rank").alias("avg_rank"),
    )


def presence_streaks(videos: DataFrame) -> DataFrame:
    """Unbroken runs of consecutive calendar days of a video in a search."""
    per_video = snapshot_videos(videos)
    w = Window.partitionBy(*S, "video_id").orderBy("date_extract")
    island = F.date_sub("date_extract", F.row_number().over(w).cast("int"))
    runs = per_video.withColumn("_island", island).groupBy(*S, "video_id", "_island").agg(
        F.min("date_extract").alias("streak_start"),
        F.max("date_extract").alias("streak_end"),
        F.min("rank").alias("best_rank"),
    )
    return runs.select(
        *S, "video_id", "streak_start", "streak_end",
        (F.datediff("streak_end", "streak_start") + 1).alias("days"), "best_rank",
    )


def rank1_tenure(videos: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots of a search led by the same video at rank 1."""
    snaps = videos.select(*K).distinct()
    leaders = videos.where(F.col("rank") == 1).groupBy(*K).agg(F.min("video_id").alias("video_id"))
    seq = F.row_number().over(Window.partitionBy(*S).orderBy("date_extract"))
    timeline = snaps.join(leaders, K, "left").withColumn("_seq", seq).where(F.col("video_id").isNotNull())
    run = F.col("_seq") - F.row_number().over(Window.partitionBy(*S, "video_id").orderBy("date_extract"))
    return timeline.withColumn("_run", run).groupBy(*S, "video_id", "_run").agg(
        F.min("date_extract").alias("start_date"),
        F.max("date_extract").alias("end_date"),
        F.count(F.lit(1)).alias("snapshots"),
    ).drop("_run")


def rolling_rank_average(videos: DataFrame, days: int = 7) -> DataFrame:
    """Each video's rank in a search averaged over a trailing window of ``days`` days."""
    per_video = snapshot_videos(videos).withColumn("_day", F.unix_date("date_extract"))
    w = Window.partitionBy(*S, "video_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return per_video.select(
        *S, "video_id", "date_extract", "rank",
        F.count(F.lit(1)).over(w).cast("int").alias("appearances_7d"),
        F.avg("rank").over(w).alias("avg_rank_7d"),
        F.min("rank").over(w).alias("best_rank_7d"),
    )


def video_retention_cohorts(videos: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Share of a weekly cohort of new videos still in the search after each day."""
    seen = videos.select(*S, "video_id", "date_extract").distinct()
    first = F.min("date_extract").over(Window.partitionBy(*S, "video_id"))
    seen = seen.withColumn("_first", first).withColumns({
        "cohort_week": week_start("_first"),
        "days_since_first": F.datediff("date_extract", "_first"),
    })
    sizes = seen.where(F.col("days_since_first") == 0).groupBy(*S, "cohort_week").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    present = (
        seen.where(F.col("days_since_first").between(0, horizon_days - 1))
        .groupBy(*S, "cohort_week", "days_since_first")
        .agg(F.count(F.lit(1)).alias("present"))
    )
    return present.join(sizes, [*S, "cohort_week"], "inner").select(
        *S, "cohort_week", "days_since_first", "cohort_size", "present",
        (F.col("present") / F.col("cohort_size")).alias("retention"),
    )


def _daily_views(videos: DataFrame) -> DataFrame:
    """A video's largest view count and best rank per date, over all searches."""
    return (
        videos.where(F.col("view_count").isNotNull())
        .groupBy("video_id", "date_extract")
        .agg(F.max("view_count").alias("views"), F.min("rank").alias("best_rank"))
    )


def _with_previous_day(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("video_id").orderBy("date_extract")
    return daily.withColumns({
        "prev_date": F.lag("date_extract").over(w),
        "prev_views": F.lag("views").over(w),
        "prev_best_rank": F.lag("best_rank").over(w),
    }).where(F.col("prev_date").isNotNull())


def view_velocity(videos: DataFrame) -> DataFrame:
    """Daily view growth of each video between the days it was seen."""
    rows = _with_previous_day(_daily_views(videos))
    gain = F.col("views") - F.col("prev_views")
    return rows.select(
        "video_id", "date_extract", "prev_date", "views", gain.alias("view_gain"),
        (gain / F.datediff("date_extract", "prev_date")).alias("views_per_day"),
        "best_rank", "prev_best_rank",
    )


def view_count_regressions(videos: DataFrame) -> DataFrame:
    """Days on which a video's view count fell below the previous day it was seen."""
    rows = _with_previous_day(_daily_views(videos)).where(F.col("views") < F.col("prev_views"))
    return rows.select(
        "video_id", "date_extract", "prev_date", "views", "prev_views",
        (F.col("prev_views") - F.col("views")).alias("decline"),
    )


def new_channels_in_top_n(videos: DataFrame, n: int = 10) -> DataFrame:
    """The first day each channel entered a search's top ``n``, with the video that did it."""
    first = (
        videos.where(F.col("rank") <= n)
        .groupBy(*S, "channel_id")
        .agg(F.min(F.struct("date_extract", "rank", "video_id")).alias("_first"))
    )
    return first.select(
        *S, "channel_id",
        F.col("_first.date_extract").alias("first_date"),
        F.col("_first.video_id").alias("video_id"),
        F.col("_first.rank").alias("rank"),
    )


def views_rank_lead_lag(videos: DataFrame) -> DataFrame:
    """Whether views grow before a video rises in a search, or after.

    A case is a video seen with views on three calendar days in a row. ``views_first`` relates
    its growth in views up to the middle day to its gain in rank from then on, ``rank_first``
    the gain up to the middle day to the growth from then on. Days that are not adjacent, and
    rows with an empty video id, form no cases; a search without cases has ``n`` 0.
    """
    history = videos.select(*K, "video_id", "rank", "view_count").where("video_id != ''").repartition(*S, "video_id")
    days = history.groupBy(*K, "video_id").agg(F.min("rank").alias("rank"), F.max(F.when(F.col("view_count") >= 0, F.col("view_count"))).alias("views"))
    w = Window.partitionBy(*S, "video_id").orderBy("date_extract")
    day = F.struct("date_extract", "rank", F.log(1 + F.col("views").cast("double")).alias("size"))
    around = days.where(F.col("views").isNotNull()).select(*S, day.alias("at"), F.lag(day).over(w).alias("before"), F.lead(day).over(w).alias("after"))
    adjacent = (F.datediff("at.date_extract", "before.date_extract") == 1) & (F.datediff("after.date_extract", "at.date_extract") == 1)
    growth = lambda a, b: F.col(f"{b}.size") - F.col(f"{a}.size")
    gain = lambda a, b: (F.col(f"{a}.rank") - F.col(f"{b}.rank")).cast("double")
    found = around.where(adjacent).groupBy(*S).agg(
        F.count(F.lit(1)).alias("n"),
        pearson(growth("before", "at"), gain("at", "after")).alias("views_first"),
        pearson(gain("before", "at"), growth("at", "after")).alias("rank_first"),
    )
    return videos.select(*S).distinct().join(found, S, "left").select(*S, F.coalesce("n", F.lit(0)).alias("n"), "views_first", "rank_first")


def views_rank_lead_lag_job(spark, tables_dir: str) -> DataFrame:
    return views_rank_lead_lag(Tables(spark, tables_dir).videos)


def best_publish_times(videos: DataFrame, top: int = 10) -> DataFrame:
    """When the videos that reach a region's top were published: weekday (1 is Monday) and hour.

    A video counts once per region, by its earliest publish time and its best rank in any search.
    """
    rows = videos.select("region", "video_id", "time_published", "rank").where("video_id != ''")
    per_video = rows.groupBy("region", "video_id").agg(F.min("time_published").alias("at"), F.min("rank").alias("best"))
    times = per_video.where(F.col("at").isNotNull()).groupBy("region", (F.weekday("at") + 1).alias("weekday"), F.hour("at").alias("hour"))
    counted = times.agg(F.count(F.lit(1)).alias("videos"), F.count_if(F.col("best") <= top).alias("top10_videos"), F.avg("best").alias("avg_best_rank"))
    return counted.select("region", "weekday", "hour", "videos", "top10_videos", (F.col("top10_videos") / F.col("videos")).alias("top10_share"), "avg_best_rank")


def best_publish_times_job(spark, tables_dir: str) -> DataFrame:
    return best_publish_times(Tables(spark, tables_dir).videos)


def time_to_top(raw_hits: DataFrame, top: int = 10) -> DataFrame:
    """How many days after publication videos reach a search's top, by region.

    Videos published before a search was first tracked are left out. Those that have not reached
    the top yet count as waiting up to the search's last day, so ``share_reached`` is the
    product-limit estimate of the share that reaches the top by that age.
    """
    ranked = clean_rank(raw_hits).select(*K, "video_id", "rank", "time_published").where("video_id != ''")
    tracked = ranked.groupBy(*S).agg(F.min("date_extract").alias("first_day"), F.max("date_extract").alias("last_day"))
    cases = ranked.groupBy(*S, "video_id").agg(
        F.to_date(F.min("time_published")).alias("published"), F.min(F.when(F.col("rank") <= top, F.col("date_extract"))).alias("reached")
    ).join(tracked, S).where(F.col("published") >= F.col("first_day"))
    age = F.greatest(F.datediff(F.coalesce("reached", "last_day"), "published"), F.lit(0)).alias("age_days")
    ages = cases.groupBy("region", age).agg(F.count(F.lit(1)).alias("cases"), F.count("reached").alias("reached"))
    # One row per region and age, so these windows stay small.
    by_age = Window.partitionBy("region").orderBy("age_days")
    at_risk = F.sum("cases").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    risks = ages.withColumn("at_risk", at_risk).where(F.col("reached") > 0)
    left = F.product(1 - F.col("reached") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return risks.select("region", "age_days", "at_risk", "reached", (1 - left).alias("share_reached"))


def time_to_top10_job(spark, tables_dir: str) -> DataFrame:
    return time_to_top(Tables(spark, tables_dir).raw_hits)


def search_snapshot_gaps(videos: DataFrame) -> DataFrame:
    """Runs of calendar days without a snapshot between a search's first and last day.

    A gap tells a crawl outage apart from real churn: comparisons across a gap
    (day over day, streaks, tenure) span more than one day.
    """
    calendar = search_calendar(videos).where(F.datediff("next_date", "date_extract") > 1)
    return calendar.select(
        *S,
        F.date_add("date_extract", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date_extract") - 1).alias("days"),
    )


# Jobs over a tables folder.

def _videos(spark, tables_dir):
    return Tables(spark, tables_dir).videos


def rank_day_over_day_job(spark, tables_dir: str) -> DataFrame:
    return rank_day_over_day(_videos(spark, tables_dir))


def top_n_churn_job(spark, tables_dir: str) -> DataFrame:
    return top_n_churn(_videos(spark, tables_dir))


def rank_shift_correlation_job(spark, tables_dir: str) -> DataFrame:
    return rank_shift_correlation(_videos(spark, tables_dir))


def cross_region_overlap_job(spark, tables_dir: str) -> DataFrame:
    return cross_region_overlap(_videos(spark, tables_dir))


def video_query_reach_job(spark, tables_dir: str) -> DataFrame:
    return video_query_reach(_videos(spark, tables_dir))


def video_search_lifetime_job(spark, tables_dir: str) -> DataFrame:
    return video_search_lifetime(_videos(spark, tables_dir))


def presence_streaks_job(spark, tables_dir: str) -> DataFrame:
    return presence_streaks(_videos(spark, tables_dir))


def rank1_tenure_job(spark, tables_dir: str) -> DataFrame:
    return rank1_tenure(_videos(spark, tables_dir))


def rolling_rank_average_job(spark, tables_dir: str) -> DataFrame:
    return rolling_rank_average(_videos(spark, tables_dir))


def video_retention_cohorts_job(spark, tables_dir: str) -> DataFrame:
    return video_retention_cohorts(_videos(spark, tables_dir))


def view_velocity_job(spark, tables_dir: str) -> DataFrame:
    return view_velocity(_videos(spark, tables_dir))


def view_count_regressions_job(spark, tables_dir: str) -> DataFrame:
    return view_count_regressions(_videos(spark, tables_dir))


def new_channels_in_top_n_job(spark, tables_dir: str) -> DataFrame:
    return new_channels_in_top_n(_videos(spark, tables_dir))


def search_snapshot_gaps_job(spark, tables_dir: str) -> DataFrame:
    return search_snapshot_gaps(_videos(spark, tables_dir))
