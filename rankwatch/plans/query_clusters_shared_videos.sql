WITH RECURSIVE s AS (SELECT DISTINCT date_extract, query, video_id FROM videos WHERE rank <= 10),
e AS (
  SELECT a.query AS src, b.query AS dst FROM s a JOIN s b
    ON a.date_extract = b.date_extract AND a.video_id = b.video_id AND a.query <> b.query
  GROUP BY a.date_extract, a.query, b.query HAVING count(*) >= 3
),
reach(node, other) AS (
  SELECT DISTINCT query, query FROM videos
  UNION
  SELECT r.node, e.dst FROM reach r JOIN e ON e.src = r.other
),
c AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node)
SELECT node AS query, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM c
