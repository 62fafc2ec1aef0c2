WITH f AS (SELECT DISTINCT * FROM videos),
l AS (
  SELECT query, region, date_extract, CAST(rank AS DOUBLE) AS r, 'views' AS attribute, CAST(view_count AS DOUBLE) AS v FROM f
  UNION ALL SELECT query, region, date_extract, rank, 'likes', like_count FROM f
  UNION ALL SELECT query, region, date_extract, rank, 'comments', comment_count FROM f
  UNION ALL SELECT query, region, date_extract, rank, 'age_days',
         date_diff('day', CAST(time_published AS DATE), date_extract) FROM f
),
p AS (
  SELECT *,
    rank() OVER (PARTITION BY query, region, date_extract, attribute ORDER BY r)
      + (count(*) OVER (PARTITION BY query, region, date_extract, attribute, r) - 1) / 2.0 AS rr,
    rank() OVER (PARTITION BY query, region, date_extract, attribute ORDER BY v)
      + (count(*) OVER (PARTITION BY query, region, date_extract, attribute, v) - 1) / 2.0 AS vr
  FROM l WHERE v IS NOT NULL
),
s AS (
  SELECT query, region, date_extract, attribute, count(*) AS n,
    covar_pop(r, v) / nullif(stddev_pop(r) * stddev_pop(v), 0) AS pearson,
    covar_pop(rr, vr) / nullif(stddev_pop(rr) * stddev_pop(vr), 0) AS spearman
  FROM p GROUP BY query, region, date_extract, attribute
),
g AS (
  SELECT DISTINCT query, region, date_extract, unnest(['views', 'likes', 'comments', 'age_days']) AS attribute
  FROM videos
)
SELECT g.query, g.region, g.date_extract, g.attribute, coalesce(s.n, 0) AS n, s.pearson, s.spearman
FROM g LEFT JOIN s USING (query, region, date_extract, attribute)
