WITH s AS (SELECT DISTINCT region, query, video_id FROM videos),
n AS (SELECT region, query, count(*) AS size FROM s GROUP BY ALL),
p AS (
  SELECT a.region, a.query AS query_a, b.query AS query_b, count(*) AS shared
  FROM s a JOIN s b ON a.region = b.region AND a.video_id = b.video_id AND a.query < b.query
  GROUP BY ALL
)
SELECT p.region, query_a, query_b, shared / (na.size + nb.size - shared) AS similarity
FROM p JOIN n na ON na.region = p.region AND na.query = query_a
JOIN n nb ON nb.region = p.region AND nb.query = query_b
WHERE shared / (na.size + nb.size - shared) >= 0.55
