SELECT query, region, date_extract, pos, video_id, title, description, view_count, like_count, comment_count,
       time_published, channel_id, channel_title
FROM (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, video_id ORDER BY pos) AS n
  FROM raw_hits WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
) WHERE n = 1
