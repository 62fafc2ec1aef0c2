WITH day AS (SELECT max(date_extract) AS day FROM raw_hits),
k AS (
  SELECT * REPLACE (nullif(title, '') AS title, nullif(description, '') AS description)
  FROM raw_hits WHERE video_id <> '' AND channel_id <> '' AND date_extract = (SELECT day FROM day)
),
f AS (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, video_id ORDER BY pos) AS n FROM k
)
SELECT query, region,
  CAST(row_number() OVER (PARTITION BY query, region, date_extract ORDER BY pos) AS INTEGER) AS rank,
  date_extract, video_id, title, description,
  coalesce(CAST(regexp_replace(view_count, '\.0$', '') AS BIGINT), 0) AS view_count,
  coalesce(CAST(regexp_replace(like_count, '\.0$', '') AS INTEGER), 0) AS like_count,
  coalesce(CAST(regexp_replace(comment_count, '\.0$', '') AS INTEGER), 0) AS comment_count,
  CAST(regexp_replace(time_published, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS time_published,
  channel_id
FROM f WHERE n = 1
UNION ALL
SELECT query, region, rank, date_extract, video_id, title, description, view_count, like_count, comment_count, time_published, channel_id
FROM videos WHERE date_extract NOT IN (SELECT day FROM day)
