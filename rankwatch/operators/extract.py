"""Flattening landed search pages and video lookups into raw hits.

A crawl lands one row per search response page and one row per lookup of one
part of one video. Extraction:

1. keeps one landing of each page (a page can land twice),
2. follows each snapshot's page chain from page 1 up to the first page without a
   next-page token, at most ``max_pages`` pages and never past a missing page,
3. numbers the items by page, then by place on the page,
4. attaches the earliest lookup of each part of each video on that date.

Pages are windowed per snapshot (a bounded group). Item positions come from a
running sum of page sizes, so no window runs over individual hits. Lookups are
reduced to one row per (date, video) with a partial aggregate before the join,
and hits without a usable video id bypass the join so that their null keys
cannot pile into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.functions.columns import item_count
from rankwatch.schemas import RAW_COLS, SNAPSHOT

DAILY_PAGE_CAP = 20
SCRIPT_PAGE_CAP = 5

_LOOKUP_FIELDS = {
    "description": ("snippet", "snippet.description"),
    "view_count": ("statistics", "statistics.viewCount"),
    "like_count": ("statistics", "statistics.likeCount"),
    "comment_count": ("statistics", "statistics.commentCount"),
}


def first_landings(pages: DataFrame) -> DataFrame:
    """One landing per (snapshot, page_no): the earliest, smallest page_id on a tie."""
    keys = [*SNAPSHOT, "page_no"]
    w = Window.partitionBy(*keys).orderBy("landed_at", "page_id")
    return pages.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def _slim_items(items):
    """Only the item fields a load reads, so the page shuffle carries nothing else."""
    return F.transform(items, lambda it: F.struct(
        it["id"]["videoId"].alias("videoId"),
        it["snippet"]["title"].alias("title"),
        it["snippet"]["publishedAt"].alias("publishedAt"),
        it["snippet"]["channelId"].alias("channelId"),
        it["snippet"]["channelTitle"].alias("channelTitle"),
    ))


def used_pages(pages: DataFrame, max_pages: int = DAILY_PAGE_CAP) -> DataFrame:
    """Pages a load follows: snapshot key, ``page_no``, ``page_id``, ``last_page``
    (no next-page token), ``items`` (the fields a load reads), ``n_items`` and
    ``item_offset`` (the items on earlier used pages).

    A page is used when pages 1..page_no all landed, page_no <= max_pages, and no
    earlier page ended the chain with a null next-page token.
    """
    slim = pages.where(F.col("page_no").between(1, max_pages)).select(
        *SNAPSHOT, "page_no", "page_id", "landed_at",
        F.col("response.nextPageToken").isNull().alias("last_page"),
        _slim_items(F.col("response.items")).alias("items"),
    )
    # One exchange on the snapshot key serves both the copy removal and the chain walk.
    pages = first_landings(slim.repartition(*SNAPSHOT))
    w = Window.partitionBy(*SNAPSHOT).orderBy("page_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    n_items = item_count("items").cast("bigint")
    ended_before = F.coalesce(F.count_if(F.col("last_page")).over(before), F.lit(0))
    return (
        pages.withColumn("_seq", F.row_number().over(w))
        .withColumn("_ended_before", ended_before)
        .withColumn("n_items", n_items)
        .withColumn("item_offset", F.coalesce(F.sum(n_items).over(before), F.lit(0)).cast("bigint"))
        .where((F.col("_seq") == F.col("page_no")) & (F.col("_ended_before") == 0))
        .drop("_seq", "_ended_before")
    )


def explode_hits(pages: DataFrame) -> DataFrame:
    """One row per item of the used pages, ``pos`` numbering items 1.. per snapshot."""
    hits = pages.select(*SNAPSHOT, "item_offset", F.posexplode("items").alias("_idx", "item"))
    return hits.select(
        *SNAPSHOT,
        (F.col("item_offset") + F.col("_idx") + 1).cast("int").alias("pos"),
        F.col("item.videoId").alias("video_id"),
        F.col("item.title").alias("title"),
        F.col("item.publishedAt").alias("time_published"),
        F.col("item.channelId").alias("channel_id"),
        F.col("item.channelTitle").alias("channel_title"),
    )


def earliest_lookups(details: DataFrame) -> DataFrame:
    """One row per (date_extract, video_id) with the text fields of the earliest
    (lowest fetch_seq) lookup of each part; empty responses give nulls."""
    first_item = F.get(F.col("response.items"), 0)
    slim = details.select(
        "date_extract", "video_id", "part", "fetch_seq",
        *[first_item.getField(path.split(".")[0]).getField(path.split(".")[1]).alias(name)
          for name, (_, path) in _LOOKUP_FIELDS.items()],
    )
    aggs = [
        F.expr(f"min_by({name}, fetch_seq) FILTER (WHERE part = '{part}')").alias(name)
        for name, (part, _) in _LOOKUP_FIELDS.items()
    ]
    return slim.groupBy("date_extract", "video_id").agg(*aggs)


def attach_lookups(hits: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add description and counts to each hit with a non-empty video id."""
    has_id = F.coalesce(F.length("video_id") > 0, F.lit(False))
    with_id = hits.where(has_id).join(lookups, ["date_extract", "video_id"], "left")
    without = hits.where(~has_id)
    for name in _LOOKUP_FIELDS:
        without = without.withColumn(name, F.lit(None).cast("string"))
    return with_id.unionByName(without).select(*RAW_COLS)


def extract_hits(pages: DataFrame, details: DataFrame, max_pages: int = DAILY_PAGE_CAP) -> DataFrame:
    """Landed pages and lookups to uncleaned raw hits in the archive's layout."""
    hits = explode_hits(used_pages(pages, max_pages))
    return attach_lookups(hits, earliest_lookups(details))
