"""Graph reports: query clusters by shared videos, and a channel out-ranking score.

Both are iterative. Each round is a join and an aggregate over the edge list;
after a fixed number of rounds the current state is checkpointed into the shared
folder, which cuts the lineage (so a lost executor does not replay every round)
and gives the driver one small number to test for convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.operators.components import component_edges
from rankwatch.operators.facts import fact_rows
from rankwatch.schemas import SNAPSHOT
from rankwatch.session import shared_dir
from rankwatch.sources.tables import Tables

K = list(SNAPSHOT)


def overlapping_pairs(sets: DataFrame, group: list[str], item: str, member: str, min_shared: int) -> DataFrame:
    """Pairs of members of one group whose item sets share at least ``min_shared`` items.

    Prefix filtering: with items ordered by rarity within the group, two sets
    sharing ``min_shared`` items share one among their first |A| - min_shared + 1
    items, so only those prefixes are joined; candidates are then counted exactly.
    """
    freq = sets.groupBy(*group, item).agg(F.count(F.lit(1)).alias("_freq"))
    per_member = Window.partitionBy(*group, member)
    ranked = sets.join(freq, [*group, item]).withColumns({
        "_size": F.count(F.lit(1)).over(per_member),
        "_pos": F.row_number().over(per_member.orderBy("_freq", item)),
    })
    prefix = ranked.where(
        (F.col("_size") >= min_shared) & (F.col("_pos") <= F.col("_size") - min_shared + 1)
    ).select(*group, member, item)
    a, b = prefix.alias("a"), prefix.alias("b")
    cond = [F.col(f"a.{g}") == F.col(f"b.{g}") for g in group] + [
        F.col(f"a.{item}") == F.col(f"b.{item}"), F.col(f"a.{member}") < F.col(f"b.{member}"),
    ]
    candidates = a.join(b, cond).select(
        *[F.col(f"a.{g}").alias(g) for g in group],
        F.col(f"a.{member}").alias("member_a"), F.col(f"b.{member}").alias("member_b"),
    ).distinct()
    left = sets.select(*group, F.col(member).alias("member_a"), item)
    right = sets.select(*group, F.col(member).alias("member_b"), item)
    return (
        candidates.join(left, [*group, "member_a"])
        .join(right, [*group, "member_b", item])
        .groupBy(*group, "member_a", "member_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` in either direction.
    """
    shared_dir(nodes.sparkSession)
    return nodes.join(component_edges(edges), "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def query_clusters_shared_videos(videos: DataFrame, top: int = 10, min_shared: int = 3) -> DataFrame:
    """Clusters of queries linked by at least ``min_shared`` top-``top`` videos on one day."""
    sets = videos.where(F.col("rank") <= top).select("date_extract", "query", "video_id").distinct()
    links = overlapping_pairs(sets, ["date_extract"], "video_id", "query", min_shared)
    edges = links.select(F.col("member_a").alias("src"), F.col("member_b").alias("dst")).distinct()
    nodes = videos.select(F.col("query").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    size = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return labels.select(
        F.col("node").alias("query"), F.col("label").alias("cluster"), size.alias("cluster_size")
    )


def outrank_edges(videos: DataFrame) -> DataFrame:
    """Weighted edges channel-below -> channel-above between adjacent ranks of a snapshot."""
    rows = fact_rows(videos, [*K, "rank", "video_id", "channel_id"])
    per_rank = rows.groupBy(*K, "rank").agg(F.min(F.struct("video_id", "channel_id")).alias("_r"))
    w = Window.partitionBy(*K).orderBy("rank")
    adjacent = per_rank.select(
        "rank", F.col("_r.channel_id").alias("dst"),
        F.lead("rank").over(w).alias("_next_rank"), F.lead("_r.channel_id").over(w).alias("src"),
    ).where((F.col("_next_rank") == F.col("rank") + 1) & (F.col("src") != F.col("dst")))
    return adjacent.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def outrank_scores(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                   rounds_per_check: int = 4) -> DataFrame:
    """Stationary scores of the damped random walk over weighted edges (PageRank).

    Walkers at a node without out-edges jump to any node uniformly. Because that
    jump and the teleport are both uniform, the solution is proportional to the
    fixed point of y = (1 - d)/n + d P'y, in which the mass reaching such nodes is
    simply dropped; iterating that (each round reads the scores once) and
    dividing by the total at the end gives the exact stationary scores.
    """
    shared_dir(nodes.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")
    ).checkpoint(eager=True)
    scores = nodes.select("node", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    # Damping shrinks the change in every round, so this ends.
    while True:
        current = scores
        for _ in range(rounds_per_check):
            inflow = moves.join(current.withColumnRenamed("node", "src"), "src").groupBy(
                F.col("dst").alias("node")
            ).agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
            current = nodes.join(inflow, "node", "left").select(
                "node",
                (F.lit((1 - damping) / n) + damping * F.coalesce("_in", F.lit(0.0))).alias("score"),
            )
        current = current.checkpoint(eager=True)
        change = current.join(scores.withColumnRenamed("score", "_old"), "node").agg(
            F.sum(F.abs(F.col("score") - F.col("_old")))
        ).first()[0]
        scores = current
        if change is None or change < tol:
            break
    total = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (F.col("score") / total).alias("score"))


def channel_outrank_score(videos: DataFrame) -> DataFrame:
    """How consistently each channel is placed directly above other channels."""
    nodes = videos.select(F.col("channel_id").alias("node")).where(F.col("node").isNotNull()).distinct()
    scores = outrank_scores(nodes, outrank_edges(videos))
    return scores.select(F.col("node").alias("channel_id"), "score")


# Jobs over a tables folder.

def query_clusters_shared_videos_job(spark, tables_dir: str) -> DataFrame:
    return query_clusters_shared_videos(Tables(spark, tables_dir).videos)


def channel_outrank_score_job(spark, tables_dir: str) -> DataFrame:
    return channel_outrank_score(Tables(spark, tables_dir).videos)
