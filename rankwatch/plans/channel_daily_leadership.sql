WITH f AS (SELECT DISTINCT * FROM videos WHERE rank <= 10)
SELECT channel_id, date_extract,
  count(DISTINCT (query, region)) FILTER (WHERE rank = 1) AS leads,
  count(DISTINCT (query, region)) AS top10,
  count(DISTINCT video_id) AS top10_videos
FROM f GROUP BY ALL
