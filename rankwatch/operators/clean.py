"""Cleaning and ranking of raw hits into staging rows.

The order matters and follows the original loader: keyless hits are dropped
first, so a later valid hit of the same video survives; then each video keeps its
first hit in the snapshot; counts are cast and missing counts become 0; finally
the survivors are numbered 1..n in search order.

The dedup and the numbering both partition by snapshot. Hash-partitioning the
hits once on the snapshot key lets both windows share that one exchange. A
snapshot is bounded by the crawl's page cap, so no window partition grows with
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import cast_counts, publish_time, zero_fill_counts
from rankwatch.schemas import RAW_COLS, SNAPSHOT, STAGING_COLS

# Columns after pos, used to order copies of one position deterministically.
_TIE_BREAK = [c for c in RAW_COLS if c not in (*SNAPSHOT, "pos")]


def drop_missing_keys(hits: DataFrame) -> DataFrame:
    """Drop hits without a video id or channel id; an empty string is kept."""
    return hits.dropna(how="any", subset=["video_id", "channel_id"])


def keep_first_hit(hits: DataFrame) -> DataFrame:
    """Keep each video's lowest-position hit per snapshot."""
    w = Window.partitionBy(*SNAPSHOT, "video_id").orderBy("pos", *_TIE_BREAK)
    return hits.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def assign_rank(hits: DataFrame) -> DataFrame:
    """Number the surviving hits 1..n in search order, per snapshot."""
    w = Window.partitionBy(*SNAPSHOT).orderBy("pos", *_TIE_BREAK)
    return hits.withColumn("rank", F.row_number().over(w))


def clean_rank(raw_hits: DataFrame, by_date: bool = False) -> DataFrame:
    """Raw hits to staging rows: drop keyless, keep first, cast, fill, rank.

    With ``by_date`` each task holds the snapshots of few dates, so that the rows can be
    written to a table partitioned by date without another exchange.
    """
    hits = drop_missing_keys(raw_hits.select(*RAW_COLS))
    hits = hits.repartitionByRange("date_extract", "query", "region") if by_date else hits.repartition(*SNAPSHOT)
    hits = keep_first_hit(hits)
    hits = cast_counts(hits).withColumn("time_published", publish_time("time_published"))
    hits = zero_fill_counts(hits)
    return assign_rank(hits).select(*STAGING_COLS)
