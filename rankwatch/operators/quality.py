"""Constraint checks and profiles of the warehouse and the raw archive.

Parquet tables enforce no NOT NULL, primary key or foreign key, so loads run
these checks before writing and refuse to write when any count is above zero.
Every check is one aggregate (or one anti join) over the tables; only the final
handful of counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.operators.facts import distinct_rows
from rankwatch.schemas import COUNT_COLS, FACT_COLS, RAW_COLS, SNAPSHOT

K = list(SNAPSHOT)
REQUIRED_FACT_FIELDS = ("date_extract", "video_id", "channel_id", "rank")


class ConstraintViolation(RuntimeError):
    """Raised when a load would break a warehouse constraint."""


def null_counts(df: DataFrame, columns=REQUIRED_FACT_FIELDS) -> DataFrame:
    """One row per column: ``check_name`` null_<column> and its null count."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])
    return wide.unpivot([], [f"null_{c}" for c in columns], "check_name", "violations")


def channel_key_repeats(channels: DataFrame) -> DataFrame:
    """Channel rows whose id is null or not unique (every such row counts)."""
    per_key = channels.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.where(F.col("channel_id").isNull() | (F.col("n") > 1))
    return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit("channel_key_repeats").alias("check_name"), "violations"
    )


def missing_channel_ids(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel ids used by fact rows but absent from the dimension, with row counts.

    Counting per channel first (a partial aggregate) means the anti join sees one
    row per channel, so a channel holding a large share of all rows never lands
    whole in one task.
    """
    per_channel = videos.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_channel.join(channels.select("channel_id"), "channel_id", "left_anti")


def orphan_rows(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Fact rows naming a channel that the dimension lacks (null ids excluded).

    The few missing ids are found first; the fact rows are then semi-joined to
    that small set, which adaptive execution broadcasts.
    """
    missing = missing_channel_ids(videos, channels).select("channel_id")
    return videos.join(missing, "channel_id", "left_semi")


def missing_channel(videos: DataFrame, channels: DataFrame) -> DataFrame:
    return missing_channel_ids(videos, channels).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit("missing_channel").alias("check_name"), "violations")


def audit_warehouse(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """The six constraint checks of the warehouse, one row each."""
    return (
        null_counts(videos)
        .unionByName(channel_key_repeats(channels))
        .unionByName(missing_channel(videos, channels))
        .select("check_name", F.col("violations").cast("bigint").alias("violations"))
    )


def raise_on_violations(checks: DataFrame) -> None:
    """Fail the calling load when any check counts a violation."""
    bad = {r["check_name"]: r["violations"] for r in checks.collect() if r["violations"]}
    if bad:
        raise ConstraintViolation(f"constraint checks failed: {bad}")


def orphan_fact_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    cols = [*K, "rank", "video_id", "channel_id"]
    return orphan_rows(videos.select(*cols), channels).select(*cols).distinct()


def unused_channels(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Dimension rows that no fact row refers to."""
    used = videos.select("channel_id").distinct()
    return channels.join(used, "channel_id", "left_anti").select(
        "channel_id", "channel_title"
    )


def doubled_fact_snapshots(videos: DataFrame) -> DataFrame:
    """Snapshots holding a repeated row or a repeated rank, with the extent of the repeat."""
    rows = videos.select(*FACT_COLS)
    sizes = rows.groupBy(*K).agg(F.count(F.lit(1)).alias("fact_rows"))
    distinct = distinct_rows(rows, K).groupBy(*K).agg(F.count(F.lit(1)).alias("distinct_rows"))
    copies = rows.groupBy(*K, "rank").agg(F.count(F.lit(1)).alias("n")).groupBy(*K).agg(
        F.max("n").cast("int").alias("copies")
    )
    out = sizes.join(distinct, K).join(copies, K)
    return out.where((F.col("distinct_rows") < F.col("fact_rows")) | (F.col("copies") > 1)).select(
        *K, "fact_rows", "distinct_rows", "copies"
    )


def repair_doubled(videos: DataFrame) -> DataFrame:
    """Each exact duplicate fact row kept once; nulls compare equal."""
    return videos.select(*FACT_COLS).distinct()


def snapshot_profile(raw_hits: DataFrame, field_count: int = len(RAW_COLS)) -> DataFrame:
    """Shape of each archived snapshot before cleaning and what cleaning removes."""
    keyed = F.col("video_id").isNotNull() & F.col("channel_id").isNotNull()
    base = raw_hits.groupBy(*K).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("video_id").isNull()).alias("no_video"),
        F.count_if(F.col("channel_id").isNull()).alias("no_channel"),
        F.count_if(~keyed).alias("dropped"),
        F.count_distinct(F.when(keyed, F.col("video_id"))).alias("_kept"),
        F.max("pos").alias("max_pos"),
    )
    return base.select(
        *K, "hits", F.lit(field_count).alias("field_count"), "no_video", "no_channel", "dropped",
        (F.col("hits") - F.col("dropped") - F.col("_kept")).alias("repeats"),
        F.col("_kept").alias("kept"), "max_pos",
    )


def snapshot_preview(raw_hits: DataFrame, n: int = 5) -> DataFrame:
    """Raw hits whose position is among the ``n`` smallest of their snapshot.

    The last of those positions is found first, from keys alone, so no other text is sorted or
    shuffled. There is one for each snapshot, far fewer than hits. Null counts as the smallest.
    """
    place = F.dense_rank().over(Window.partitionBy(*K).orderBy("pos"))
    places = raw_hits.select(*K, "pos").withColumn("_place", place).where(F.col("_place") <= n)
    last = places.groupBy(*(F.col(c).alias(f"_{c}") for c in K)).agg(F.max("pos").alias("_last"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in K]
    near = F.col("pos").isNull() | (F.col("pos") <= F.col("_last"))
    return raw_hits.join(F.broadcast(last), [*same, near]).select(*RAW_COLS)


# Counts are decimal digits, optionally ending in ".0"; publish times are ISO-8601
# with a "Z" or a +HH:MM / -HH:MM offset.
COUNT_PATTERN = r"^[0-9]+(\.0)?\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
COUNT_LIMITS = {"view_count": 9223372036854775807, "like_count": 2147483647, "comment_count": 2147483647}


def _count_is_bad(c: str):
    digits = F.regexp_replace(F.regexp_replace(F.col(c), r"\.0$", ""), r"^0+(?=[0-9])", "")
    limit = COUNT_LIMITS[c]
    too_long = F.length(digits) > len(str(limit))
    too_big = digits.try_cast("decimal(20,0)") > F.lit(limit).cast("decimal(20,0)")
    return ~F.col(c).rlike(COUNT_PATTERN) | too_long | F.coalesce(too_big, F.lit(False))


def bad_values(raw_hits: DataFrame) -> DataFrame:
    """One row per non-null raw value that the load could not cast."""
    checks = {c: _count_is_bad(c) for c in COUNT_COLS}
    checks["time_published"] = ~F.col("time_published").rlike(TIME_PATTERN)
    flagged = raw_hits.select(
        *K, "pos",
        F.array(*[
            F.when(F.col(c).isNotNull() & bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, bad in checks.items()
        ]).alias("_bad"),
    )
    return (
        flagged.select(*K, "pos", F.explode(F.array_compact("_bad")).alias("b"))
        .select(*K, "pos", "b.column_name", "b.value")
    )
