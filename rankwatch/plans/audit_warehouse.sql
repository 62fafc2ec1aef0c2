SELECT 'null_date_extract' AS check_name, count(*) FILTER (WHERE date_extract IS NULL) AS violations FROM videos
UNION ALL SELECT 'null_video_id', count(*) FILTER (WHERE video_id IS NULL) FROM videos
UNION ALL SELECT 'null_channel_id', count(*) FILTER (WHERE channel_id IS NULL) FROM videos
UNION ALL SELECT 'null_rank', count(*) FILTER (WHERE rank IS NULL) FROM videos
UNION ALL SELECT 'channel_key_repeats', count(*) FROM channels c
  WHERE c.channel_id IS NULL OR (SELECT count(*) FROM channels d WHERE d.channel_id = c.channel_id) > 1
UNION ALL SELECT 'missing_channel', count(*) FROM videos v
  WHERE v.channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_id = v.channel_id)
