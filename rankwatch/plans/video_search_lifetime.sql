WITH v AS (SELECT query, region, date_extract, video_id, min(rank) AS rank FROM videos GROUP BY ALL)
SELECT query, region, video_id, min(date_extract) AS first_date, max(date_extract) AS last_date,
  count(*) AS days_present, min(rank) AS best_rank, max(rank) AS worst_rank, avg(rank) AS avg_rank
FROM v GROUP BY ALL
