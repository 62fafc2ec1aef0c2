WITH f AS (SELECT DISTINCT * FROM videos)
SELECT CAST(CASE grouping(query, region, date_extract) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  query, region, date_extract,
  count(DISTINCT (query, region, date_extract)) AS snapshots, count(*) AS fact_rows,
  count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels,
  min(date_extract) AS first_date, max(date_extract) AS last_date
FROM f GROUP BY ROLLUP (query, region, date_extract)
