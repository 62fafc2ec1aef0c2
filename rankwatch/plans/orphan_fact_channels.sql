SELECT DISTINCT query, region, date_extract, rank, video_id, channel_id
FROM videos v
WHERE channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_id = v.channel_id)
