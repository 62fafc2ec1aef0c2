WITH RECURSIVE f AS (SELECT DISTINCT * FROM videos),
r AS (SELECT query, region, date_extract, rank, min({'v': video_id, 'c': channel_id}).c AS ch FROM f GROUP BY ALL),
e AS (
  SELECT b.ch AS src, a.ch AS dst, count(*) AS w FROM r a JOIN r b
    ON a.query = b.query AND a.region = b.region AND a.date_extract = b.date_extract AND b.rank = a.rank + 1
  WHERE a.ch <> b.ch GROUP BY ALL
),
nodes AS (SELECT DISTINCT channel_id AS node FROM videos WHERE channel_id IS NOT NULL),
n AS (SELECT count(*) AS n FROM nodes),
m AS (SELECT e.src, e.dst, e.w / sum(e.w) OVER (PARTITION BY e.src) AS p FROM e),
it(step, node, score) AS (
  SELECT 0, node, 1.0 / (SELECT n FROM n) FROM nodes
  UNION ALL
  SELECT it.step + 1, nodes.node,
    0.15 / (SELECT n FROM n) + 0.85 * (
      coalesce((SELECT sum(i.score * m.p) FROM it i JOIN m ON m.src = i.node WHERE m.dst = nodes.node), 0)
      + (SELECT coalesce(sum(i.score), 0) FROM it i WHERE i.node NOT IN (SELECT src FROM m)) / (SELECT n FROM n))
  FROM (SELECT DISTINCT step FROM it WHERE step < 200) it, nodes
)
SELECT node AS channel_id, score FROM it WHERE step = 200
