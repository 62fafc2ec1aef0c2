WITH snaps AS (
  SELECT query, region, date_extract,
         lag(date_extract) OVER (PARTITION BY query, region ORDER BY date_extract) AS prev_date
  FROM (SELECT DISTINCT query, region, date_extract FROM videos)
),
v AS (SELECT query, region, date_extract, video_id, min(rank) AS rank FROM videos GROUP BY ALL),
c AS (
  SELECT s.query, s.region, s.date_extract, CAST(a.rank AS DOUBLE) AS r, CAST(b.rank AS DOUBLE) AS p
  FROM snaps s
  JOIN v a ON a.query = s.query AND a.region = s.region AND a.date_extract = s.date_extract
  JOIN v b ON b.query = s.query AND b.region = s.region AND b.date_extract = s.prev_date AND b.video_id = a.video_id
),
g AS (
  SELECT query, region, date_extract, count(*) AS common, avg(abs(r - p)) AS mean_abs_shift,
         covar_pop(r, p) / nullif(stddev_pop(r) * stddev_pop(p), 0) AS rank_corr
  FROM c GROUP BY ALL
)
SELECT s.query, s.region, s.date_extract, s.prev_date, coalesce(g.common, 0) AS common,
       g.mean_abs_shift, g.rank_corr
FROM snaps s LEFT JOIN g USING (query, region, date_extract)
WHERE s.prev_date IS NOT NULL
