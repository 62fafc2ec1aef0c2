SELECT query, region, count(DISTINCT video_id) AS distinct_videos, count(DISTINCT date_extract) AS snapshots
FROM videos GROUP BY ALL
