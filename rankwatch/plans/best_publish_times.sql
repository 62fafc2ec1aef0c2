WITH v AS (
  SELECT region, video_id, min(time_published) AS published, min(rank) AS best
  FROM videos WHERE video_id <> '' GROUP BY ALL HAVING min(time_published) IS NOT NULL
)
SELECT region, isodow(published) AS weekday, hour(published) AS hour, count(*) AS videos,
  count(*) FILTER (best <= 10) AS top10_videos, count(*) FILTER (best <= 10) / count(*) AS top10_share, avg(best) AS avg_best_rank
FROM v GROUP BY ALL
