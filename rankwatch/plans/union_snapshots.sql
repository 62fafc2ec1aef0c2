SELECT * FROM videos
UNION ALL
SELECT query, region,
  CAST(row_number() OVER (PARTITION BY query, region, date_extract ORDER BY pos) AS INTEGER) AS rank,
  date_extract, video_id, title, description,
  coalesce(CAST(regexp_replace(view_count, '\.0$', '') AS BIGINT), 0),
  coalesce(CAST(regexp_replace(like_count, '\.0$', '') AS INTEGER), 0),
  coalesce(CAST(regexp_replace(comment_count, '\.0$', '') AS INTEGER), 0),
  CAST(regexp_replace(time_published, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP),
  channel_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, video_id ORDER BY pos) AS n
  FROM raw_hits WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
) WHERE n = 1
