SELECT * FROM raw_hits WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
