WITH v AS (SELECT query, region, date_extract, video_id, min(rank) AS rank FROM videos GROUP BY ALL)
SELECT a.query, a.region, a.video_id, a.date_extract, a.rank,
  CAST(count(*) AS INTEGER) AS appearances_7d, avg(b.rank) AS avg_rank_7d, min(b.rank) AS best_rank_7d
FROM v a JOIN v b ON a.query = b.query AND a.region = b.region AND a.video_id = b.video_id
  AND b.date_extract BETWEEN a.date_extract - INTERVAL 6 DAY AND a.date_extract
GROUP BY a.query, a.region, a.video_id, a.date_extract, a.rank
