"""Which searches to keep when the lookup quota does not allow all of them.

Searches are ordered greedily: the next one should add the most videos that no earlier one
shows. Choosing one search at a time would take as many passes as there are searches. Here each
pass places many at once. It gives every video that several searches show to the first search
in the order of what they would add, and places those that are left with nearly all they
promised. The others are counted again in the next pass, without the videos now covered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.operators.ordering import in_order
from rankwatch.schemas import SEARCH
from rankwatch.sources.tables import Tables

S = list(SEARCH)
# A search is placed only if it adds at least this share, in percent, of the most that any could add.
AT_LEAST = 90


def first_holder(shared: DataFrame, searches: DataFrame) -> DataFrame:
    """Each shared video with the one of ``searches`` that comes first in order, and shows it."""
    order = F.struct((-F.col("gain")).alias("down"), "search")
    return shared.join(searches.select("search", "gain"), "search").groupBy("video_id").agg(F.min(order)["search"].alias("search"))


def added(holders: DataFrame, searches: DataFrame) -> DataFrame:
    """The searches with ``adds``: the videos that only they show and those they hold."""
    held = holders.groupBy("search").agg(F.count(F.lit(1)).alias("held"))
    return searches.join(held, "search", "left").withColumn("adds", F.col("own") + F.coalesce("held", F.lit(0))).drop("held")


def greedy_passes(searches: DataFrame, shared: DataFrame, at_least: int) -> list[DataFrame]:
    """Place all ``searches`` (``search``, ``own``), given which ``shared`` videos each shows.

    Returns the searches placed in each pass, with ``gain``, by which they are ordered, and ``adds``.

    Within a pass no later search can add more than its gain, so a search that keeps its share of
    its own gain is placed. From the first one on that does not, its gain is the mark for all others.
    """
    passes = []
    while not searches.isEmpty():
        gains = searches.join(shared.groupBy("search").agg(F.count(F.lit(1)).alias("more")), "search", "left")
        gains = gains.select("search", "own", (F.col("own") + F.coalesce("more", F.lit(0))).alias("gain"))
        counted = added(first_holder(shared, gains), gains).checkpoint(eager=True)
        mark = counted.where(100 * F.col("adds") < at_least * F.col("gain")).agg(F.max("gain")).first()[0] or 0
        kept = 100 * F.col("adds") >= at_least * F.greatest("gain", F.lit(mark))
        first = (F.col("gain") > mark) | kept
        chosen = counted.where(first).drop("adds")
        # Without those not placed, the placed ones may hold more videos.
        holders = first_holder(shared, chosen).checkpoint(eager=True)
        passes.append(added(holders, chosen).withColumn("pass", F.lit(len(passes))).checkpoint(eager=True))
        searches = counted.where(~first).select("search", "own").checkpoint(eager=True)
        shared = shared.join(holders.select("video_id"), "video_id", "left_anti").checkpoint(eager=True)
    return passes


def search_budget_plan(videos: DataFrame, at_least: int = AT_LEAST) -> DataFrame:
    """All searches in an order that keeps as many videos in view as possible at every cut.

    At each ``place``, ``new_videos`` is at least ``at_least`` percent of the most that any search
    not placed before would add. ``videos`` is the size of the search's own set and
    ``covered_share`` the share of all videos covered so far.
    """
    pairs = videos.select(*S, "video_id").distinct()
    sizes = pairs.groupBy(*S).agg(F.count(F.lit(1)).alias("videos"))
    sizes = sizes.withColumn("search", F.monotonically_increasing_id()).checkpoint(eager=True)
    pairs = pairs.join(sizes.select(*S, "search"), S).select("search", "video_id").checkpoint(eager=True)
    # Most videos belong to one search; they are only counted, and the passes handle the rest.
    reach = pairs.groupBy("video_id").agg(F.count(F.lit(1)).alias("n"), F.min("search").alias("search"))
    own = reach.where("n = 1").groupBy("search").agg(F.count(F.lit(1)).alias("own"))
    shared = pairs.join(reach.where("n > 1").select("video_id"), "video_id", "left_semi").checkpoint(eager=True)
    searches = sizes.select("search").join(own, "search", "left").select("search", F.coalesce("own", F.lit(0)).alias("own"))
    passes = greedy_passes(searches.checkpoint(eager=True), shared, at_least)
    if not passes:
        return sizes.select(*S, F.lit(0).alias("place"), "videos", F.lit(0).cast("bigint").alias("new_videos"), F.lit(0.0).alias("covered_share"))
    placed = reduce(DataFrame.unionByName, passes).withColumnRenamed("adds", "new_videos")
    order = [F.col("pass"), F.col("gain").desc(), F.col("search")]
    ordered = in_order(placed, order, {"place": F.lit(1), "covered": F.col("new_videos")})
    total = placed.agg(F.sum("new_videos")).first()[0]
    return ordered.join(sizes, "search").select(*S, F.col("place").cast("int").alias("place"), "videos", "new_videos", (F.col("covered") / F.lit(total)).alias("covered_share"))


def search_budget_plan_job(spark, tables_dir: str) -> DataFrame:
    return search_budget_plan(Tables(spark, tables_dir).videos)
