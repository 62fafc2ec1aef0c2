WITH f AS (SELECT DISTINCT * FROM videos WHERE view_count IS NOT NULL),
b AS (
  SELECT query, region, date_extract, video_id, min({'r': rank, 'v': view_count}) AS best
  FROM f GROUP BY ALL
),
s AS (SELECT query, region, date_extract, video_id, best.r AS r, best.v AS v FROM b),
n AS (SELECT query, region, date_extract, count(*) AS n FROM s GROUP BY ALL),
p AS (
  SELECT a.query, a.region, a.date_extract,
         count(*) FILTER (WHERE a.v > b.v) AS concordant,
         count(*) FILTER (WHERE a.v < b.v) AS discordant,
         count(*) FILTER (WHERE a.v = b.v) AS tied
  FROM s a JOIN s b ON a.query = b.query AND a.region = b.region
   AND a.date_extract = b.date_extract AND a.r < b.r
  GROUP BY ALL
)
SELECT n.query, n.region, n.date_extract, CAST(n.n * (n.n - 1) / 2 AS BIGINT) AS pairs,
       coalesce(concordant, 0) AS concordant, coalesce(discordant, 0) AS discordant,
       coalesce(tied, 0) AS tied,
       CASE WHEN n.n > 1 THEN (coalesce(concordant, 0) - coalesce(discordant, 0)) / (n.n * (n.n - 1) / 2) END AS tau
FROM n LEFT JOIN p USING (query, region, date_extract)
