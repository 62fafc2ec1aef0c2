"""Views of the fact table that reports share.

The fact table has no key, and a snapshot that was loaded twice holds every row
twice. Reports therefore work on distinct rows. A plain ``distinct()`` would
shuffle every column, long descriptions included; instead the columns a report
needs are kept and the others are folded into a 96-bit fingerprint, so the
shuffle carries only the needed columns while duplicates are still decided over
the whole row. Distinct is planned as a partial (map-side) aggregate, so repeated
rows collapse before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.schemas import SNAPSHOT

_FP = ("_row_fp1", "_row_fp2")
FINGERPRINT_COLS = _FP


def row_fingerprint(cols: Sequence[str]) -> list:
    """Two independent hashes (96 bits) of the given columns, nulls included."""
    # Null flags make a null distinguishable from a value that moved columns.
    parts = [F.col(c) for c in cols] + [F.isnull(c) for c in cols]
    return [F.xxhash64(*parts).alias(_FP[0]), F.hash(*parts).alias(_FP[1])]


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None,
                  cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of ``df`` over all its columns, projected onto ``keep``.

    With ``cluster_by`` the rows are hash-partitioned on those columns first; a
    report that then groups or windows by keys containing them reuses that one
    exchange for every later step instead of shuffling again. Use it only with
    keys whose groups stay bounded (a snapshot), never with a skewed key.
    """
    stored = all(c in df.columns for c in _FP)
    data_cols = [c for c in df.columns if c not in _FP]
    keep = list(keep or data_cols)
    rest = [c for c in data_cols if c not in keep]
    if not rest:
        rows = df.select(*keep)
    elif stored:
        # A fingerprint of the whole row written with the table: the other
        # columns (long text included) are not even read.
        rows = df.select(*keep, *_FP)
    else:
        rows = df.select(*keep, *row_fingerprint(rest))
    if cluster_by:
        rows = rows.repartition(*cluster_by)
    return rows.distinct().drop(*[c for c in _FP if c in rows.columns])


def fact_rows(videos: DataFrame, keep: Sequence[str] | None = None,
              cluster_by: Sequence[str] | None = SNAPSHOT) -> DataFrame:
    """Distinct fact rows with the columns a report needs, clustered by snapshot
    unless ``cluster_by`` says otherwise (``None`` keeps map-side combining)."""
    return distinct_rows(videos, keep, cluster_by)


def snapshot_videos(videos: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per snapshot and video: the video's smallest rank there.

    ``extra`` columns come from that smallest-rank row (lowest values first on a tie),
    so they stay consistent with the rank.
    """
    extra = list(extra)
    keys = [*SNAPSHOT, "video_id"]
    rows = fact_rows(videos, [*keys, "rank", *extra], cluster_by=SNAPSHOT)
    if not extra:
        return rows.groupBy(*keys).agg(F.min("rank").alias("rank"))
    best = F.min(F.struct("rank", *extra)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, "_best.*")
