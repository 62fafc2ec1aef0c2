WITH snaps AS (
  SELECT query, region, date_extract,
         lag(date_extract) OVER (PARTITION BY query, region ORDER BY date_extract) AS prev_date
  FROM (SELECT DISTINCT query, region, date_extract FROM videos)
),
top AS (SELECT DISTINCT query, region, date_extract, video_id FROM videos WHERE rank <= 100),
c AS (
  SELECT s.query, s.region, s.date_extract, s.prev_date,
    (SELECT count(*) FROM top t WHERE t.query = s.query AND t.region = s.region AND t.date_extract = s.date_extract
       AND NOT EXISTS (SELECT 1 FROM top p WHERE p.query = s.query AND p.region = s.region
                       AND p.date_extract = s.prev_date AND p.video_id = t.video_id)) AS entered,
    (SELECT count(*) FROM top p WHERE p.query = s.query AND p.region = s.region AND p.date_extract = s.prev_date
       AND NOT EXISTS (SELECT 1 FROM top t WHERE t.query = s.query AND t.region = s.region
                       AND t.date_extract = s.date_extract AND p.video_id = t.video_id)) AS dropped,
    (SELECT count(*) FROM top t JOIN top p ON p.video_id = t.video_id AND p.query = t.query AND p.region = t.region
       WHERE t.query = s.query AND t.region = s.region AND t.date_extract = s.date_extract
         AND p.date_extract = s.prev_date) AS stayed
  FROM snaps s WHERE s.prev_date IS NOT NULL
)
SELECT *, stayed / nullif(entered + dropped + stayed, 0) AS jaccard FROM c
