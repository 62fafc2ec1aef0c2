SELECT query, region, date_extract, count(*) AS hits, 13 AS field_count,
  count(*) FILTER (WHERE video_id IS NULL) AS no_video,
  count(*) FILTER (WHERE channel_id IS NULL) AS no_channel,
  count(*) FILTER (WHERE video_id IS NULL OR channel_id IS NULL) AS dropped,
  count(*) FILTER (WHERE video_id IS NOT NULL AND channel_id IS NOT NULL)
    - count(DISTINCT video_id) FILTER (WHERE video_id IS NOT NULL AND channel_id IS NOT NULL) AS repeats,
  count(DISTINCT video_id) FILTER (WHERE video_id IS NOT NULL AND channel_id IS NOT NULL) AS kept,
  max(pos) AS max_pos
FROM raw_hits GROUP BY query, region, date_extract
