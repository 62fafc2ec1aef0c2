WITH pages AS (
  SELECT query, region, date_extract, page_no, first(response ORDER BY landed_at, page_id) AS response FROM search_pages GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER s AS place, count(*) FILTER (response.nextPageToken IS NULL) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM pages WINDOW s AS (PARTITION BY query, region, date_extract ORDER BY page_no)
),
items AS (
  SELECT query, region, date_extract, page_no, generate_subscripts(response.items, 1) AS idx, unnest(response.items) AS item
  FROM numbered WHERE page_no = place AND page_no <= 20 AND ended = 0
),
lookups AS (
  SELECT date_extract, video_id, first(response.items[1].snippet ORDER BY fetch_seq) FILTER (part = 'snippet') AS snippet,
    first(response.items[1].statistics ORDER BY fetch_seq) FILTER (part = 'statistics') AS statistics
  FROM video_details GROUP BY ALL
),
hits AS (
  SELECT i.query, i.region, i.date_extract, page_no * 1000 + idx AS pos, item.id.videoId AS video_id, item.snippet.title AS title,
    snippet.description AS description, statistics.viewCount AS view_count, statistics.likeCount AS like_count,
    statistics.commentCount AS comment_count, item.snippet.publishedAt AS time_published,
    item.snippet.channelId AS channel_id, item.snippet.channelTitle AS channel_title
  FROM items i LEFT JOIN lookups l ON l.date_extract = i.date_extract AND l.video_id = item.id.videoId AND l.video_id <> ''
  UNION ALL
  SELECT * FROM raw_hits WHERE date_extract NOT IN (SELECT date_extract FROM search_pages)
),
firsts AS (
  SELECT * FROM hits
  WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND date_extract NOT IN (SELECT date_extract FROM videos)
  QUALIFY row_number() OVER (PARTITION BY query, region, date_extract, video_id ORDER BY pos) = 1
),
loaded AS (
  SELECT query, region, row_number() OVER (PARTITION BY query, region, date_extract ORDER BY pos)::INT AS rank, date_extract, video_id, title, description,
    coalesce(view_count::DOUBLE::BIGINT, 0) AS view_count, coalesce(like_count::DOUBLE::INT, 0) AS like_count, coalesce(comment_count::DOUBLE::INT, 0) AS comment_count,
    regexp_replace(time_published, '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS time_published, channel_id, channel_title
  FROM firsts
),
titles AS (
  SELECT channel_id, channel_title FROM channels
  UNION ALL
  SELECT channel_id, arg_min_null(channel_title, (date_extract, query, region, rank)) FROM loaded
  WHERE channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL) GROUP BY channel_id
)
SELECT f.*, t.channel_title
FROM (SELECT * FROM videos UNION ALL SELECT * EXCLUDE channel_title FROM loaded) f LEFT JOIN titles t ON f.channel_id = t.channel_id
