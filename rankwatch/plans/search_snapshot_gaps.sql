WITH s AS (
  SELECT query, region, date_extract,
         lead(date_extract) OVER (PARTITION BY query, region ORDER BY date_extract) AS next_date
  FROM (SELECT DISTINCT query, region, date_extract FROM videos)
)
SELECT query, region, CAST(date_extract + INTERVAL 1 DAY AS DATE) AS gap_start,
  CAST(next_date - INTERVAL 1 DAY AS DATE) AS gap_end,
  CAST(date_diff('day', date_extract, next_date) - 1 AS INTEGER) AS days
FROM s WHERE date_diff('day', date_extract, next_date) > 1
