SELECT DISTINCT channel_id FROM raw_hits
WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
  AND channel_id NOT IN (SELECT channel_id FROM channels)
