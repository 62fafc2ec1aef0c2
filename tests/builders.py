"""Small hand-made inputs for tests. All values are invented for the tests."""

from __future__ import annotations

import datetime as dt

from rankwatch.schemas import RAW_DDL, SEARCH_PAGE_DDL, VIDEO_DETAIL_DDL


def raw_hits(spark, rows, query="kids", region="RU"):
    """rows: (date, pos, video_id, title, description, views, likes, comments, published, channel_id, channel_title)."""
    data = [(query, region, dt.date.fromisoformat(r[0]), *r[1:]) for r in rows]
    return spark.createDataFrame(data, RAW_DDL)


def item(video_id, title="t", channel_id="c1", channel_title="C1", published="2024-01-01T00:00:00Z"):
    return {
        "id": {"kind": "video", "videoId": video_id, "channelId": None, "playlistId": None},
        "snippet": {"publishedAt": published, "channelId": channel_id, "title": title,
                    "channelTitle": channel_title, "liveBroadcastContent": "none"},
    }


def page(page_id, page_no, items, token="next", date="2024-03-01", query="kids", region="RU",
         landed="2024-03-02T09:00:00"):
    return {
        "page_id": page_id, "query": query, "region": region,
        "date_extract": dt.date.fromisoformat(date), "page_no": page_no,
        "landed_at": dt.datetime.fromisoformat(landed),
        "response": {"kind": "searchPage", "nextPageToken": token, "regionCode": region,
                     "pageInfo": {"totalResults": 1000, "resultsPerPage": 50}, "items": items},
    }


def pages(spark, rows):
    return spark.createDataFrame(rows, SEARCH_PAGE_DDL)


def lookup(lookup_id, video_id, part, seq, date="2024-03-01", description=None, views=None, likes=None,
           comments=None, empty=False, fetched="2024-03-02T09:30:00"):
    items = []
    if not empty:
        items = [{
            "id": video_id,
            "snippet": {"publishedAt": None, "channelId": None, "title": None, "description": description,
                        "channelTitle": None} if part == "snippet" else None,
            "statistics": {"viewCount": views, "likeCount": likes, "favoriteCount": "0",
                           "commentCount": comments} if part == "statistics" else None,
        }]
    return {
        "lookup_id": lookup_id, "date_extract": dt.date.fromisoformat(date), "video_id": video_id,
        "part": part, "fetch_seq": seq, "fetched_at": dt.datetime.fromisoformat(fetched),
        "response": {"kind": "videoPage", "items": items},
    }


def lookups(spark, rows):
    return spark.createDataFrame(rows, VIDEO_DETAIL_DDL)
