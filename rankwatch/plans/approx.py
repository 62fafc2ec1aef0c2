"""Approximate and set-similarity reports for very large fact tables.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are partial aggregates whose state per group has a fixed size,
whatever the number of rows. Heavy channels are counted exactly, because an
exact partial count per channel is as cheap as a sketch in Spark.

Similar searches are found with a prefix-filtered set-similarity join: each
search keeps only the rarest videos of its set as join tokens, which two sets
above the threshold must share. Popular videos, the ones that would make a
plain self-join emit a pair for every two searches showing them, sort last and
rarely serve as tokens. Candidate pairs are then verified exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import rank_band
from rankwatch.operators.facts import fact_rows
from rankwatch.schemas import SEARCH, SNAPSHOT
from rankwatch.sources.tables import Tables

S = list(SEARCH)
K = list(SNAPSHOT)


def approx_distinct_videos(videos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct videos per search (HLL++, relative standard deviation ``rsd``)."""
    return videos.groupBy(*S).agg(
        F.approx_count_distinct("video_id", rsd).alias("distinct_videos"),
        F.count_distinct("date_extract").alias("snapshots"),
    )


def approx_view_quantiles_by_band(videos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of views per day and band of ten ranks."""
    rows = fact_rows(
        videos.where(F.col("view_count").isNotNull()), [*K, "rank", "video_id", "view_count"], cluster_by=None
    )
    q = F.percentile_approx("view_count", [0.5, 0.9], accuracy)
    out = rows.groupBy("date_extract", rank_band("rank").alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return out.select(
        "date_extract", "band", "rows",
        F.col("_q")[0].cast("bigint").alias("p50_views"), F.col("_q")[1].cast("bigint").alias("p90_views"),
    )


def approx_heavy_channels(raw_hits: DataFrame, share: float = 0.01) -> DataFrame:
    """Channels holding at least ``share`` of all archived hits with a channel."""
    hits = raw_hits.where(F.col("channel_id").isNotNull())
    counts = hits.groupBy("channel_id").agg(F.count(F.lit(1)).alias("hits"))
    total = counts.agg(F.sum("hits")).scalar()
    return counts.where(F.col("hits") >= F.lit(share) * total).select(
        "channel_id", "hits", (F.col("hits") / total).alias("share")
    )


def similar_sets(sets: DataFrame, group: list[str], item: str, member: str, threshold: float) -> DataFrame:
    """Exact pairs of sets in the same ``group`` with Jaccard similarity >= ``threshold``.

    ``sets`` holds one row per (group, member, item); ``threshold`` is in (0, 1]. Each member's items are
    ordered by global rarity within the group; its first |A| - ceil(t |A|) + 1
    items form its prefix, and any two sets with Jaccard >= t share a prefix item.
    Candidates must also pass the size filter t |A| <= |B| <= |A| / t.
    """
    freq = sets.groupBy(*group, item).agg(F.count(F.lit(1)).alias("_freq"))
    sized = sets.join(freq, [*group, item])
    per_member = Window.partitionBy(*group, member)
    order = per_member.orderBy("_freq", item)
    sized = sized.withColumns({
        "_size": F.count(F.lit(1)).over(per_member),
        "_pos": F.row_number().over(order),
    })
    # The small slack keeps floating-point error from shortening a prefix; a longer
    # prefix only adds candidates, which the exact check removes.
    prefix_len = F.col("_size") - F.ceil(F.col("_size") * threshold - 1e-9) + 1
    prefix = sized.where(F.col("_pos") <= prefix_len).select(*group, member, item, "_size")
    a, b = prefix.alias("a"), prefix.alias("b")
    cond = [F.col(f"a.{g}") == F.col(f"b.{g}") for g in group] + [
        F.col(f"a.{item}") == F.col(f"b.{item}"),
        F.col(f"a.{member}") < F.col(f"b.{member}"),
        F.col("b._size") >= F.col("a._size") * threshold,
        F.col("a._size") >= F.col("b._size") * threshold,
    ]
    candidates = a.join(b, cond).select(
        *[F.col(f"a.{g}").alias(g) for g in group],
        F.col(f"a.{member}").alias("member_a"), F.col(f"b.{member}").alias("member_b"),
        F.col("a._size").alias("size_a"), F.col("b._size").alias("size_b"),
    ).distinct()
    left = sets.select(*group, F.col(member).alias("member_a"), item)
    right = sets.select(*group, F.col(member).alias("member_b"), item)
    shared = (
        candidates.join(left, [*group, "member_a"])
        .join(right, [*group, "member_b", item])
        .groupBy(*group, "member_a", "member_b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.withColumn("similarity", similarity).where(F.col("similarity") >= threshold)


def approx_similar_queries(videos: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Pairs of queries in one region whose video sets have Jaccard similarity >= ``threshold``.

    The similarity is exact. A higher threshold shortens the prefixes, so that fewer
    queries meet over a common video.
    """
    sets = videos.select("region", "query", "video_id").distinct()
    pairs = similar_sets(sets, ["region"], "video_id", "query", threshold)
    return pairs.select(
        "region", F.col("member_a").alias("query_a"), F.col("member_b").alias("query_b"), "similarity"
    )


# Jobs over a tables folder.

def approx_distinct_videos_job(spark, tables_dir: str) -> DataFrame:
    return approx_distinct_videos(Tables(spark, tables_dir).videos)


def approx_view_quantiles_by_band_job(spark, tables_dir: str) -> DataFrame:
    return approx_view_quantiles_by_band(Tables(spark, tables_dir).videos)


def approx_heavy_channels_job(spark, tables_dir: str) -> DataFrame:
    return approx_heavy_channels(Tables(spark, tables_dir).raw_hits)


def approx_similar_queries_job(spark, tables_dir: str) -> DataFrame:
    return approx_similar_queries(Tables(spark, tables_dir).videos)
