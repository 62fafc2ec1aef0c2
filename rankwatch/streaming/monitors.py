"""Streaming monitors of the crawl: page copies, snapshot completion, hourly
landings, lookup sessions and current video statistics.

Each monitor is a streaming DataFrame plus a sink that keeps its final result
correct across restarts: stateful aggregations run in update mode and upsert
the changed keys into a keyed table; completion keeps the pages of open
snapshots and a short record of completed ones; lookup sessions recompute every date that received lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rankwatch.functions.columns import item_count, utc_date
from rankwatch.schemas import SNAPSHOT
from rankwatch.session import ensure_worker_imports
from rankwatch.sources.landing import Landing
from rankwatch.streaming.sinks import KeyedTable, replace_partitions, run_available

K = list(SNAPSHOT)
MAX_PAGES = 20


# Page copies -----------------------------------------------------------------

PAGE_DEDUP_DDL = (
    "query STRING, region STRING, page_no INT, page_id BIGINT, first_landed_at TIMESTAMP, copies BIGINT, date_extract DATE"
)


def first_page_landings(pages: DataFrame) -> DataFrame:
    """The first landing of each page of each snapshot, and how often it was landed."""
    agg = pages.select(*K, "page_no", "page_id", "landed_at").groupBy(*K, "page_no").agg(
        F.min(F.struct("landed_at", "page_id")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        *K, "page_no", F.col("_first.page_id").alias("page_id"),
        F.col("_first.landed_at").alias("first_landed_at"), "copies",
    )


def stream_page_dedup(spark: SparkSession, pages: Landing, out_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Recompute the first landings of every date that received pages in a micro-batch.

    No state is kept, so a page counts however late it lands.
    """
    def refresh(batch: DataFrame, _batch_id: int) -> None:
        dates = [r[0] for r in batch.select("date_extract").distinct().collect()]
        if dates:
            landed = pages.batch(spark).where(F.col("date_extract").isin(dates))
            replace_partitions(first_page_landings(landed), out_path, "date_extract")

    stream = pages.stream(spark, max_files_per_trigger).select("date_extract")
    run_available(stream.writeStream.foreachBatch(refresh), checkpoint)
    return spark.read.schema(PAGE_DEDUP_DDL).parquet(out_path).select(
        *K, "page_no", "page_id", "first_landed_at", "copies"
    )


# Snapshot completion -------------------------------------------------------------

COMPLETION_DDL = "query STRING, region STRING, date_extract DATE, pages INT, completed_at TIMESTAMP"
# Landing times travel as epoch microseconds, so no time zone is involved in Python.
_COMPLETION_OUT = "query STRING, region STRING, date_extract DATE, pages INT, completed_us BIGINT"
_COMPLETION_STATE = "pages ARRAY<INT>, landed ARRAY<BIGINT>, last ARRAY<BOOLEAN>, open BOOLEAN"


def chain_completion(pages: dict[int, tuple], max_pages: int = MAX_PAGES):
    """(k, completed_at) when pages 1..k form a finished chain, else None.

    ``pages`` maps page_no -> (earliest landed_at, token is null).
    """
    latest = None
    for k in range(1, max_pages + 1):
        if k not in pages:
            return None
        landed, last = pages[k]
        latest = landed if latest is None or landed > latest else latest
        if last or k == max_pages:
            return k, latest
    return None


def _complete(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known, before = {}, None
    if state.exists:
        pages_, landed, last, open_ = state.get
        known = {p: (t, b) for p, t, b in zip(pages_, landed, last)}
        before = None if open_ else dict(known)
    for pdf in batches:
        for page_no, t, is_last in zip(pdf["page_no"], pdf["landed_us"], pdf["is_last"]):
            page_no, t = int(page_no), int(t)
            if page_no not in known or t < known[page_no][0]:
                known[page_no] = (t, bool(is_last))
    result = chain_completion(known)
    if result is None:
        items = sorted(known.items())
        state.update(([p for p, _ in items], [v[0] for v in items], [v[1] for v in items], True))
        return
    k, completed_at = result
    # Of a completed snapshot only the first landings of its pages stay, as a copy that landed
    # earlier but arrives later moves the time of completion.
    chain = {page_no: known[page_no] for page_no in range(1, k + 1)}
    unchanged = before == chain
    state.update((list(chain), [v[0] for v in chain.values()], [v[1] for v in chain.values()], False))
    if unchanged:
        return
    yield pd.DataFrame({
        "query": [key[0]], "region": [key[1]], "date_extract": [key[2]],
        "pages": [k], "completed_us": [completed_at],
    })


def snapshot_completions(pages: DataFrame) -> DataFrame:
    """Streaming: one row per snapshot when its page chain completes, and again if a late copy
    shows that it was complete earlier.

    Open snapshots keep their pages (number, first landing, last-page flag) in state,
    completed ones the pages of their chain.
    """
    slim = pages.select(
        *K, "page_no", F.unix_micros("landed_at").alias("landed_us"),
        F.col("response.nextPageToken").isNull().alias("is_last"),
    ).where(F.col("page_no").between(1, MAX_PAGES))
    done = slim.groupBy(*K).applyInPandasWithState(
        _complete, _COMPLETION_OUT, _COMPLETION_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return done.select(*K, "pages", F.timestamp_micros("completed_us").alias("completed_at"))


def stream_snapshot_completion(spark: SparkSession, pages: Landing, out_path: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The completed snapshots in a keyed table; a later row of a snapshot replaces the earlier one."""
    ensure_worker_imports(spark)
    table = KeyedTable(spark, out_path, COMPLETION_DDL, K, buckets=16)
    stream = snapshot_completions(pages.stream(spark, max_files_per_trigger))
    run_available(stream.writeStream.outputMode("append").foreachBatch(lambda df, _: table.upsert(df)), checkpoint)
    return table.read()


# Hourly landings ----------------------------------------------------------------

HOURLY_DDL = (
    "window_start TIMESTAMP, window_end TIMESTAMP, query STRING, region STRING, date_extract DATE, "
    "pages BIGINT, items BIGINT, late_pages BIGINT"
)


def hourly_landings(pages: DataFrame) -> DataFrame:
    """Streaming: pages, items and late pages of each snapshot per UTC hour of landing.

    State is one row of counters per hour and snapshot, so a busy hour spreads over all
    tasks. No watermark is needed, and files arriving in any order still count exactly.
    """
    late = F.datediff(utc_date("landed_at"), F.col("date_extract")) > 1
    agg = pages.groupBy(F.window("landed_at", "1 hour"), *K).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(item_count("response.items")).cast("bigint").alias("items"),
        F.count_if(late).alias("late_pages"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *K, "pages", "items", "late_pages",
    )


def hourly_landing_counts(spark: SparkSession, pages: Landing, out_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the counters of each hour and snapshot, and add them up per hour."""
    table = KeyedTable(spark, out_path, HOURLY_DDL, ["window_start", *K])
    stream = hourly_landings(pages.stream(spark, max_files_per_trigger))
    run_available(stream.writeStream.outputMode("update").foreachBatch(lambda df, _: table.upsert(df)), checkpoint)
    return table.read().groupBy("window_start", "window_end").agg(
        F.sum("pages").alias("pages"), F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("snapshots"), F.sum("late_pages").alias("late_pages"),
    )


# Lookup sessions ----------------------------------------------------------------

SESSION_GAP_SECONDS = 600


def lookup_sessions_of(details: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of lookups per date: a gap longer than ``gap_seconds`` starts a new one.

    Lookups are first added up in slots as long as the gap. No gap fits inside a slot, so
    the window sees only the slots of a date, however many lookups they hold. Lookups
    without a time form a session of their own.
    """
    # Slot -1 holds the lookups without a time.
    slotted = details.select(
        "date_extract", "fetched_at", "video_id", (item_count("response.items") == 0).alias("_empty"),
        F.coalesce(F.floor(F.unix_seconds("fetched_at") / gap_seconds), F.lit(-1)).alias("_slot"),
    )
    slots = slotted.groupBy("date_extract", "_slot").agg(
        F.min("fetched_at").alias("_from"), F.max("fetched_at").alias("_to"),
        F.count(F.lit(1)).alias("_lookups"), F.count_if("_empty").alias("_empty"),
    )
    w = Window.partitionBy("date_extract").orderBy("_slot")
    gap = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(w))
    starts = F.coalesce(gap > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    slots = slots.withColumn("_start", starts).withColumn("_session", F.sum("_start").over(w))
    videos = slotted.select("date_extract", "_slot", "video_id").distinct().join(
        slots.select("date_extract", "_slot", "_session"), ["date_extract", "_slot"]
    ).groupBy("date_extract", "_session").agg(F.count_distinct("video_id").alias("videos"))
    return slots.groupBy("date_extract", "_session").agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"),
        F.sum("_lookups").alias("lookups"), F.sum("_empty").alias("empty"),
    ).join(videos, ["date_extract", "_session"]).select(
        "date_extract", "session_start", "session_end", "lookups", "videos", "empty"
    )


SESSIONS_DDL = (
    "session_start TIMESTAMP, session_end TIMESTAMP, lookups BIGINT, videos BIGINT, empty BIGINT, date_extract DATE"
)


def lookup_sessions(spark: SparkSession, lookups: Landing, out_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Recompute the sessions of every date that received lookups in a micro-batch."""
    def refresh(batch: DataFrame, _batch_id: int) -> None:
        dates = [r[0] for r in batch.select("date_extract").distinct().collect()]
        if not dates:
            return
        details = lookups.batch(spark).where(F.col("date_extract").isin(dates))
        replace_partitions(lookup_sessions_of(details), out_path, "date_extract")

    stream = lookups.stream(spark, max_files_per_trigger).select("date_extract")
    run_available(stream.writeStream.foreachBatch(refresh), checkpoint)
    return spark.read.schema(SESSIONS_DDL).parquet(out_path).select(
        "date_extract", "session_start", "session_end", "lookups", "videos", "empty"
    )


# Current video statistics -------------------------------------------------------

STATS_DDL = (
    "video_id STRING, as_of_date DATE, view_count BIGINT, like_count BIGINT, comment_count BIGINT, lookups BIGINT"
)


def current_statistics(details: DataFrame) -> DataFrame:
    """Streaming: each video's latest statistics lookup with items, and the lookup count."""
    stats = details.where((F.col("part") == "statistics") & (F.size("response.items") > 0))
    item = F.get(F.col("response.items"), 0).getField("statistics")
    latest = stats.groupBy("video_id").agg(
        F.max_by(
            F.struct(
                F.col("date_extract").alias("as_of_date"),
                item.getField("viewCount").cast("bigint").alias("view_count"),
                item.getField("likeCount").cast("bigint").alias("like_count"),
                item.getField("commentCount").cast("bigint").alias("comment_count"),
            ),
            F.struct("date_extract", "fetch_seq"),
        ).alias("_latest"),
        F.count(F.lit(1)).alias("lookups"),
    )
    return latest.select("video_id", "_latest.*", "lookups")


def video_stats_current(spark: SparkSession, lookups: Landing, out_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    table = KeyedTable(spark, out_path, STATS_DDL, ["video_id"])
    stream = current_statistics(lookups.stream(spark, max_files_per_trigger))
    run_available(stream.writeStream.outputMode("update").foreachBatch(lambda df, _: table.upsert(df)), checkpoint)
    return table.read()
