WITH f AS (
  SELECT query, region, date_extract, rank, video_id,
         CAST(like_count AS DOUBLE) / nullif(view_count, 0) AS like_rate,
         CAST(comment_count AS DOUBLE) / nullif(view_count, 0) AS comment_rate
  FROM (SELECT DISTINCT * FROM videos)
)
SELECT *, CASE WHEN like_rate IS NOT NULL THEN CAST(rank() OVER (
         PARTITION BY query, region, date_extract ORDER BY like_rate DESC NULLS LAST) AS INTEGER) END AS like_rate_place
FROM f
