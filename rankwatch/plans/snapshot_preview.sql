SELECT query, region, date_extract, pos, video_id, title, description, view_count, like_count,
       comment_count, time_published, channel_id, channel_title
FROM (
  SELECT *, dense_rank() OVER (PARTITION BY query, region, date_extract ORDER BY pos) AS place FROM raw_hits
) WHERE place <= 5
