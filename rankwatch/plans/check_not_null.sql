SELECT 'null_date_extract' AS check_name, count(*) FILTER (WHERE date_extract IS NULL) AS violations FROM videos
UNION ALL SELECT 'null_video_id', count(*) FILTER (WHERE video_id IS NULL) FROM videos
UNION ALL SELECT 'null_channel_id', count(*) FILTER (WHERE channel_id IS NULL) FROM videos
UNION ALL SELECT 'null_rank', count(*) FILTER (WHERE rank IS NULL) FROM videos
