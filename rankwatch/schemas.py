"""Declared schemas and column lists shared by every job."""

# A snapshot is one search's ordered results for one day.
SEARCH = ("query", "region")
SNAPSHOT = ("query", "region", "date_extract")

# Uncleaned hits, as archived: counts and publish time stay text.
RAW_DDL = (
    "query STRING, region STRING, date_extract DATE, pos INT, "
    "video_id STRING, title STRING, description STRING, "
    "view_count STRING, like_count STRING, comment_count STRING, "
    "time_published STRING, channel_id STRING, channel_title STRING"
)
RAW_COLS = tuple(c.split()[0] for c in RAW_DDL.split(", "))

# Cleaned and ranked hits of one load, before they reach the warehouse.
STAGING_DDL = (
    "query STRING, region STRING, pos INT, rank INT, date_extract DATE, "
    "video_id STRING, title STRING, description STRING, "
    "view_count BIGINT, like_count INT, comment_count INT, "
    "time_published TIMESTAMP_NTZ, channel_id STRING, channel_title STRING"
)
STAGING_COLS = tuple(c.split()[0] for c in STAGING_DDL.split(", "))

CHANNELS_DDL = "channel_id STRING, channel_title STRING"
CHANNEL_COLS = ("channel_id", "channel_title")

VIDEOS_DDL = (
    "query STRING, region STRING, rank INT, date_extract DATE, "
    "video_id STRING, title STRING, description STRING, "
    "view_count BIGINT, like_count INT, comment_count INT, "
    "time_published TIMESTAMP_NTZ, channel_id STRING"
)
FACT_COLS = tuple(c.split()[0] for c in VIDEOS_DDL.split(", "))

COUNT_COLS = ("view_count", "like_count", "comment_count")
# Free-text columns of the raw archive.
TEXT_COLS = ("title", "description", "channel_title")

# Landed search response page, as crawled; unknown keys are ignored on read.
SEARCH_PAGE_DDL = (
    "page_id BIGINT, query STRING, region STRING, date_extract DATE, page_no INT, "
    "landed_at TIMESTAMP, "
    "response STRUCT<kind: STRING, nextPageToken: STRING, regionCode: STRING, "
    "pageInfo: STRUCT<totalResults: BIGINT, resultsPerPage: INT>, "
    "items: ARRAY<STRUCT<id: STRUCT<kind: STRING, videoId: STRING, channelId: STRING, "
    "playlistId: STRING>, snippet: STRUCT<publishedAt: STRING, channelId: STRING, "
    "title: STRING, channelTitle: STRING, liveBroadcastContent: STRING>>>>"
)

# Landed lookup of one part (snippet or statistics) of one video.
VIDEO_DETAIL_DDL = (
    "lookup_id BIGINT, date_extract DATE, video_id STRING, part STRING, "
    "fetch_seq BIGINT, fetched_at TIMESTAMP, "
    "response STRUCT<kind: STRING, items: ARRAY<STRUCT<id: STRING, "
    "snippet: STRUCT<publishedAt: STRING, channelId: STRING, title: STRING, "
    "description: STRING, channelTitle: STRING>, "
    "statistics: STRUCT<viewCount: STRING, likeCount: STRING, favoriteCount: STRING, "
    "commentCount: STRING>>>>"
)
