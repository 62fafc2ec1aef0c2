WITH c AS (
  SELECT query, region, date_extract, channel_id,
         CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
         min(rank) AS best_rank
  FROM (SELECT DISTINCT * FROM videos)
  GROUP BY query, region, date_extract, channel_id
)
SELECT *, CAST(rank() OVER (PARTITION BY query, region, date_extract ORDER BY total_views DESC) AS INTEGER) AS views_rank
FROM c
