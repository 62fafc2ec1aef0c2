WITH ranked AS (
  WITH k AS (SELECT * FROM raw_hits WHERE video_id IS NOT NULL AND channel_id IS NOT NULL),
  f AS (
    SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, video_id ORDER BY pos) AS n FROM k
  )
  SELECT query, region,
    CAST(row_number() OVER (PARTITION BY query, region, date_extract ORDER BY pos) AS INTEGER) AS rank,
    date_extract, video_id, title, description,
    coalesce(CAST(regexp_replace(view_count, '\.0$', '') AS BIGINT), 0) AS view_count,
    coalesce(CAST(regexp_replace(like_count, '\.0$', '') AS INTEGER), 0) AS like_count,
    coalesce(CAST(regexp_replace(comment_count, '\.0$', '') AS INTEGER), 0) AS comment_count,
    CAST(regexp_replace(time_published, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS time_published,
    channel_id
  FROM f WHERE n = 1
),
r AS (SELECT * FROM ranked WHERE video_id <> ''),
tracked AS (SELECT query, region, min(date_extract) AS first_day, max(date_extract) AS last_day FROM r GROUP BY ALL),
cases AS (
  SELECT region, greatest(coalesce(reached, last_day) - published, 0) AS age_days, reached
  FROM (
    SELECT query, region, video_id, min(time_published)::DATE AS published, min(date_extract) FILTER (rank <= 10) AS reached FROM r GROUP BY ALL
  ) JOIN tracked USING (query, region)
  WHERE published >= first_day
),
ages AS (SELECT region, age_days, count(*) AS n, count(reached) AS reached FROM cases GROUP BY ALL),
risks AS (SELECT region, age_days, sum(n) OVER (PARTITION BY region ORDER BY age_days DESC)::BIGINT AS at_risk, reached FROM ages)
SELECT region, age_days::INT AS age_days, at_risk, reached,
  1 - product(1 - reached / at_risk) OVER (PARTITION BY region ORDER BY age_days) AS share_reached
FROM risks WHERE reached > 0
