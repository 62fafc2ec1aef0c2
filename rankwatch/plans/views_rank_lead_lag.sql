WITH d AS (
  SELECT query, region, video_id, date_extract, min(rank) AS rank, max(view_count) FILTER (view_count >= 0) AS views
  FROM videos WHERE video_id <> '' GROUP BY ALL
),
cases AS (
  SELECT b.query, b.region,
    ln((1 + b.views) / (1 + a.views)) AS growth, a.rank - b.rank AS gain,
    ln((1 + c.views) / (1 + b.views)) AS next_growth, b.rank - c.rank AS next_gain
  FROM d a
  JOIN d b ON (a.query, a.region, a.video_id) = (b.query, b.region, b.video_id) AND b.date_extract = a.date_extract + 1
  JOIN d c ON (c.query, c.region, c.video_id) = (b.query, b.region, b.video_id) AND c.date_extract = b.date_extract + 1
  WHERE a.views IS NOT NULL AND b.views IS NOT NULL AND c.views IS NOT NULL
),
found AS (
  SELECT query, region, count(*) AS n,
    covar_pop(growth, next_gain) / nullif(stddev_pop(growth) * stddev_pop(next_gain), 0) AS views_first,
    covar_pop(gain, next_growth) / nullif(stddev_pop(gain) * stddev_pop(next_growth), 0) AS rank_first
  FROM cases GROUP BY ALL
)
SELECT s.query, s.region, coalesce(f.n, 0) AS n, f.views_first, f.rank_first
FROM (SELECT DISTINCT query, region FROM videos) s LEFT JOIN found f ON s.query = f.query AND s.region = f.region
