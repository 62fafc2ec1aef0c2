WITH f AS (SELECT DISTINCT * FROM videos),
above AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (
    PARTITION BY query, region, date_extract, rank ORDER BY video_id, view_count DESC NULLS LAST, time_published DESC NULLS LAST
  ) = 1
)
SELECT f.query, f.region, f.date_extract, f.rank, f.video_id,
       a.video_id AS above_video_id,
       f.view_count - a.view_count AS view_diff,
       f.time_published > a.time_published AS is_newer
FROM f LEFT JOIN above a
  ON a.query = f.query AND a.region = f.region AND a.date_extract = f.date_extract
 AND a.rank = f.rank - 1
