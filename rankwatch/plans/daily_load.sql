WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, page_no ORDER BY landed_at, page_id) AS copy
  FROM search_pages WHERE page_no BETWEEN 1 AND 20
),
c AS (
  SELECT *, row_number() OVER w AS seq,
    coalesce(sum(CASE WHEN response.nextPageToken IS NULL THEN 1 ELSE 0 END)
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended,
    coalesce(sum(coalesce(len(response.items), 0))
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM p WHERE copy = 1
  WINDOW w AS (PARTITION BY query, region, date_extract ORDER BY page_no)
),
u AS (SELECT * FROM c WHERE seq = page_no AND ended = 0),
h AS (
  SELECT query, region, date_extract, off, unnest(response.items) AS item,
         generate_subscripts(response.items, 1) AS idx
  FROM u
),
hits AS (
  SELECT query, region, date_extract, CAST(off + idx AS INTEGER) AS pos,
    item.id.videoId AS video_id, item.snippet.title AS title, item.snippet.publishedAt AS time_published,
    item.snippet.channelId AS channel_id, item.snippet.channelTitle AS channel_title
  FROM h
),
lk AS (
  SELECT date_extract, video_id,
    arg_min(response.items[1].snippet.description, fetch_seq) FILTER (WHERE part = 'snippet') AS description,
    arg_min(response.items[1].statistics.viewCount, fetch_seq) FILTER (WHERE part = 'statistics') AS view_count,
    arg_min(response.items[1].statistics.likeCount, fetch_seq) FILTER (WHERE part = 'statistics') AS like_count,
    arg_min(response.items[1].statistics.commentCount, fetch_seq) FILTER (WHERE part = 'statistics') AS comment_count
  FROM video_details GROUP BY date_extract, video_id
),
raw AS (
  SELECT h.query, h.region, h.date_extract, h.pos, h.video_id, h.title,
    CASE WHEN h.video_id <> '' THEN lk.description END AS description,
    CASE WHEN h.video_id <> '' THEN lk.view_count END AS view_count,
    CASE WHEN h.video_id <> '' THEN lk.like_count END AS like_count,
    CASE WHEN h.video_id <> '' THEN lk.comment_count END AS comment_count,
    h.time_published, h.channel_id, h.channel_title
  FROM hits h LEFT JOIN lk ON lk.date_extract = h.date_extract AND lk.video_id = h.video_id
)
, k AS (SELECT * FROM raw WHERE video_id IS NOT NULL AND channel_id IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, video_id ORDER BY pos) AS n FROM k)
SELECT query, region,
  CAST(row_number() OVER (PARTITION BY query, region, date_extract ORDER BY pos) AS INTEGER) AS rank,
  date_extract, video_id, title, description,
  coalesce(CAST(regexp_replace(view_count, '\.0$', '') AS BIGINT), 0) AS view_count,
  coalesce(CAST(regexp_replace(like_count, '\.0$', '') AS INTEGER), 0) AS like_count,
  coalesce(CAST(regexp_replace(comment_count, '\.0$', '') AS INTEGER), 0) AS comment_count,
  CAST(regexp_replace(time_published, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS time_published,
  channel_id
FROM f WHERE n = 1
