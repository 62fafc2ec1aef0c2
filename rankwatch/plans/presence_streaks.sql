WITH v AS (SELECT query, region, date_extract, video_id, min(rank) AS rank FROM videos GROUP BY ALL),
g AS (
  SELECT *, date_extract - CAST(row_number() OVER (PARTITION BY query, region, video_id ORDER BY date_extract) AS INTEGER) AS island
  FROM v
)
SELECT query, region, video_id, min(date_extract) AS streak_start, max(date_extract) AS streak_end,
  CAST(date_diff('day', min(date_extract), max(date_extract)) + 1 AS INTEGER) AS days, min(rank) AS best_rank
FROM g GROUP BY query, region, video_id, island
