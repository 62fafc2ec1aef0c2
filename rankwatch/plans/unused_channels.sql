SELECT channel_id, channel_title FROM channels c
WHERE NOT EXISTS (SELECT 1 FROM videos v WHERE v.channel_id = c.channel_id)
