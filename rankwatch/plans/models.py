"""Models of rank: attribute regression, attribute importance, consensus order and
a top-10 entry classifier.

Fits reduce the data to per-group sufficient statistics with built-in
aggregates first (sums of products for least squares), so only one small row per
group reaches the Python solver. The classifier trains with Spark ML, which
distributes the optimisation over the partitions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import age_days
from rankwatch.operators.facts import fact_rows, snapshot_videos
from rankwatch.plans.snapshots import rank_attribute_correlation
from rankwatch.plans.trends import search_calendar
from rankwatch.schemas import SEARCH, SNAPSHOT
from rankwatch.session import ensure_worker_imports
from rankwatch.sources.tables import Tables

S = list(SEARCH)
K = list(SNAPSHOT)
REGRESSORS = ("views", "likes", "comments", "age")
_X = tuple(REGRESSORS)

REGRESSION_SCHEMA = (
    "query STRING, region STRING, n BIGINT, b0 DOUBLE, b_views DOUBLE, b_likes DOUBLE, "
    "b_comments DOUBLE, b_age DOUBLE, r2 DOUBLE"
)


def _moments(rows: DataFrame, group: list[str]) -> DataFrame:
    """Means and covariances of the attributes and the rank, one row per group."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("m_y"), F.var_pop("y").alias("v_y")]
    for i, a in enumerate(_X):
        aggs += [F.avg(a).alias(f"m_{a}"), F.covar_pop(a, "y").alias(f"y_{a}")]
        aggs += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for b in _X[i:]]
    return rows.groupBy(*group).agg(*aggs)


def _solve(batches):
    """Least squares from centred moments, so nearly constant attributes keep their precision."""
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            cov = np.array([[row[f"c_{min(i, j, key=_X.index)}_{max(i, j, key=_X.index)}"] for j in _X] for i in _X])
            with_y, mean = np.array([row[f"y_{a}"] for a in _X]), np.array([row[f"m_{a}"] for a in _X])
            scale = np.sqrt(np.maximum(np.diag(cov), 0))
            fit = [None] * 6
            # A constant attribute still varies by rounding; what counts is its size next to the mean.
            if row["n"] >= 6 and np.all(scale > 1e-13 * np.maximum(1, np.abs(mean))):
                values, vectors = np.linalg.eigh(cov / np.outer(scale, scale))
                if values.min() > 1e-12 * values.max():
                    beta = vectors @ ((vectors.T @ (with_y / scale)) / values) / scale
                    r2 = beta @ with_y / row["v_y"] if row["v_y"] > 0 else None
                    fit = [row["m_y"] - beta @ mean, *beta.tolist(), r2]
            out.append([row["query"], row["region"], row["n"], *fit])
        yield pd.DataFrame(out, columns=["query", "region", "n", "b0", "b_views", "b_likes", "b_comments", "b_age", "r2"])


def rank_attribute_regression(videos: DataFrame) -> DataFrame:
    """Least-squares fit per search of rank on log views, log likes, log comments and age."""
    rows = fact_rows(
        videos.where(
            F.col("view_count").isNotNull() & F.col("like_count").isNotNull()
            & F.col("comment_count").isNotNull() & F.col("time_published").isNotNull()
        ),
        [*K, "rank", "video_id", "view_count", "like_count", "comment_count", "time_published"],
        cluster_by=None,
    )
    design = rows.select(
        *S,
        F.col("rank").cast("double").alias("y"),
        F.log1p("view_count").alias("views"),
        F.log1p("like_count").alias("likes"),
        F.log1p("comment_count").alias("comments"),
        age_days().cast("double").alias("age"),
    )
    return _moments(design, S).mapInPandas(_solve, REGRESSION_SCHEMA)


def attribute_importance_by_day(videos: DataFrame) -> DataFrame:
    """Per day, how strongly each attribute tracks search position, and which leads.

    Importance is the mean absolute Spearman correlation of rank with the
    attribute over the day's snapshots (each snapshot weighted by its rows);
    the leading attribute is the most important one, and ``leader_changed`` shows
    the days on which the lead passed to another attribute.
    """
    corr = rank_attribute_correlation(videos).where(F.col("spearman").isNotNull())
    daily = corr.groupBy("date_extract", "attribute").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("spearman").alias("mean_spearman"),
        (F.sum(F.abs("spearman") * F.col("n")) / F.sum("n")).alias("importance"),
    )
    day = Window.partitionBy("date_extract").orderBy(F.desc("importance"), "attribute")
    daily = daily.withColumn("importance_rank", F.row_number().over(day).cast("int"))
    # One row per day, so that a day can be compared with the one before.
    days = daily.groupBy("date_extract").agg(
        F.min_by("attribute", "importance_rank").alias("_leader"),
        F.collect_list(F.struct(
            "attribute", "snapshots", "mean_spearman", "importance", "importance_rank",
            (F.col("importance_rank") == 1).alias("is_leading"),
        )).alias("_attributes"),
    )
    before = F.lag("_leader").over(Window.orderBy("date_extract"))
    days = days.withColumn("leader_changed", F.coalesce(before != F.col("_leader"), F.lit(False)))
    return days.select("date_extract", F.inline("_attributes"), "leader_changed")


def consensus_video_ranking(videos: DataFrame) -> DataFrame:
    """One consensus order of a search's videos over all its snapshots (Borda count).

    In each snapshot of n videos, the video at rank r earns (n - r + 1) / n
    points; a snapshot without the video gives none. borda_score averages the
    points over all the search's snapshots, so a video that ranks high on every
    day scores near 1. Ties are broken by mean rank, then video id.
    """
    per_video = snapshot_videos(videos)
    size = F.count(F.lit(1)).over(Window.partitionBy(*K))
    points = per_video.withColumn("_points", (size - F.col("rank") + 1) / size)
    snapshots = videos.select(*K).distinct().groupBy(*S).agg(F.count(F.lit(1)).alias("_snapshots"))
    scores = points.groupBy(*S, "video_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("rank").alias("mean_rank"),
        F.min("rank").alias("best_rank"),
        F.sum("_points").alias("_points"),
    ).join(snapshots, S)
    scores = scores.withColumn("borda_score", F.col("_points") / F.col("_snapshots"))
    order = Window.partitionBy(*S).orderBy(F.desc("borda_score"), "mean_rank", "video_id")
    return scores.select(
        *S, F.row_number().over(order).cast("int").alias("consensus_rank"), "video_id",
        "borda_score", "snapshots", "mean_rank", "best_rank",
    )


FEATURES = ("rank", "log_views", "log_likes", "log_comments", "age_days", "in_top10", "rank_gain", "seen_before")


def top10_entry_examples(videos: DataFrame, top: int = 10) -> DataFrame:
    """One example per video and snapshot that has a next snapshot in its search.

    The label says whether the video is in the search's top ``top`` on that next
    snapshot (absent counts as no).
    """
    calendar = search_calendar(videos)
    per_video = snapshot_videos(videos, ["view_count", "like_count", "comment_count", "time_published"])
    history = Window.partitionBy(*S, "video_id").orderBy("date_extract")
    feats = per_video.join(calendar.select(*K, "next_date"), K).where(F.col("next_date").isNotNull())
    feats = feats.select(
        *K, "video_id", "next_date",
        F.col("rank").cast("double").alias("rank"),
        F.log1p(F.coalesce("view_count", F.lit(0))).alias("log_views"),
        F.log1p(F.coalesce("like_count", F.lit(0))).alias("log_likes"),
        F.log1p(F.coalesce("comment_count", F.lit(0))).alias("log_comments"),
        F.coalesce(age_days(), F.lit(0)).cast("double").alias("age_days"),
        (F.col("rank") <= top).cast("double").alias("in_top10"),
        F.coalesce(F.lag("rank").over(history) - F.col("rank"), F.lit(0)).cast("double").alias("rank_gain"),
        F.lag("rank").over(history).isNotNull().cast("double").alias("seen_before"),
    )
    nxt = per_video.where(F.col("rank") <= top).select(
        *S, F.col("date_extract").alias("next_date"), "video_id", F.lit(1.0).alias("label")
    )
    return feats.join(nxt, [*S, "next_date", "video_id"], "left").fillna(0.0, ["label"])


def top10_entry_model(videos: DataFrame, train_share: float = 0.75, top: int = 10) -> DataFrame:
    """Train a logistic model on earlier days and score the later, held-out days.

    Returns the held-out examples with the predicted probability and class.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    examples = top10_entry_examples(videos, top).checkpoint(eager=True)
    days = examples.select("date_extract").distinct()
    cut = days.agg(F.percentile(F.unix_date("date_extract"), train_share)).scalar()
    train = examples.where(F.unix_date("date_extract") <= cut)
    test = examples.where(F.unix_date("date_extract") > cut)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        *K, "video_id", F.col("rank").cast("int").alias("rank"), F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


# Jobs over a tables folder.

def rank_attribute_regression_job(spark, tables_dir: str) -> DataFrame:
    ensure_worker_imports(spark)
    return rank_attribute_regression(Tables(spark, tables_dir).videos)


def attribute_importance_by_day_job(spark, tables_dir: str) -> DataFrame:
    return attribute_importance_by_day(Tables(spark, tables_dir).videos)


def consensus_video_ranking_job(spark, tables_dir: str) -> DataFrame:
    return consensus_video_ranking(Tables(spark, tables_dir).videos)


def top10_entry_model_job(spark, tables_dir: str) -> DataFrame:
    return top10_entry_model(Tables(spark, tables_dir).videos)
