SELECT query, region, date_extract, pos, video_id,
  coalesce(CAST(regexp_replace(view_count, '\.0$', '') AS BIGINT), 0) AS view_count,
  coalesce(CAST(regexp_replace(like_count, '\.0$', '') AS INTEGER), 0) AS like_count,
  coalesce(CAST(regexp_replace(comment_count, '\.0$', '') AS INTEGER), 0) AS comment_count
FROM raw_hits
