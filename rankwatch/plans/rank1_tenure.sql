WITH snaps AS (SELECT DISTINCT query, region, date_extract FROM videos),
lead AS (SELECT query, region, date_extract, min(video_id) AS video_id FROM videos WHERE rank = 1 GROUP BY ALL),
t AS (
  SELECT s.*, l.video_id,
    row_number() OVER (PARTITION BY s.query, s.region ORDER BY s.date_extract) AS seq
  FROM snaps s LEFT JOIN lead l USING (query, region, date_extract)
),
r AS (
  SELECT *, seq - row_number() OVER (PARTITION BY query, region, video_id ORDER BY date_extract) AS run
  FROM t WHERE video_id IS NOT NULL
)
SELECT query, region, video_id, min(date_extract) AS start_date, max(date_extract) AS end_date, count(*) AS snapshots
FROM r GROUP BY query, region, video_id, run
