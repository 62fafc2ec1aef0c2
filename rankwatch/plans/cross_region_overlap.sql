WITH snaps AS (SELECT DISTINCT query, date_extract, region FROM videos),
top AS (SELECT DISTINCT query, date_extract, region, video_id FROM videos WHERE rank <= 100),
p AS (
  SELECT a.query, a.date_extract, a.region AS region_a, b.region AS region_b,
    (SELECT count(*) FROM top x JOIN top y ON x.video_id = y.video_id
      WHERE x.query = a.query AND y.query = a.query AND x.date_extract = a.date_extract
        AND y.date_extract = a.date_extract AND x.region = a.region AND y.region = b.region) AS shared,
    (SELECT count(DISTINCT video_id) FROM top x WHERE x.query = a.query AND x.date_extract = a.date_extract
        AND x.region IN (a.region, b.region)) AS union_size
  FROM snaps a JOIN snaps b ON a.query = b.query AND a.date_extract = b.date_extract AND a.region < b.region
)
SELECT *, shared / nullif(union_size, 0) AS jaccard FROM p
