SELECT query, region, date_extract, pos, video_id,
  CAST(regexp_replace(view_count, '\.0$', '') AS BIGINT) AS view_count,
  CAST(regexp_replace(like_count, '\.0$', '') AS INTEGER) AS like_count,
  CAST(regexp_replace(comment_count, '\.0$', '') AS INTEGER) AS comment_count
FROM raw_hits
