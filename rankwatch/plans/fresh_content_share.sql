WITH f AS (
  SELECT *, date_diff('day', CAST(time_published AS DATE), date_extract) AS age
  FROM (SELECT DISTINCT * FROM videos)
  WHERE rank <= 100 AND time_published IS NOT NULL
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract ORDER BY age) AS pos,
         count(*) OVER (PARTITION BY query, region, date_extract) AS n
  FROM f
)
SELECT query, region, date_extract, count(*) AS rows,
       count(*) FILTER (WHERE age <= 6) AS fresh_7,
       count(*) FILTER (WHERE age <= 29) AS fresh_30,
       count(*) FILTER (WHERE age <= 6) / count(*) AS share_7,
       count(*) FILTER (WHERE age <= 29) / count(*) AS share_30,
       CAST(min(age) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS INTEGER) AS median_age_days
FROM o GROUP BY query, region, date_extract
