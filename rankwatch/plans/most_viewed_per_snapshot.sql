WITH f AS (SELECT DISTINCT * FROM videos WHERE view_count IS NOT NULL),
b AS (
  SELECT query, region, date_extract, video_id,
         min({'r': rank, 'v': view_count}) AS best
  FROM f GROUP BY query, region, date_extract, video_id
),
p AS (
  SELECT query, region, date_extract, video_id, best.v AS view_count, best.r AS rank,
         CAST(rank() OVER (PARTITION BY query, region, date_extract ORDER BY best.v DESC) AS INTEGER) AS views_place
  FROM b
)
SELECT query, region, date_extract, video_id, view_count, views_place, rank FROM p WHERE views_place <= 10
