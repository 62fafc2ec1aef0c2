WITH f AS (SELECT DISTINCT * FROM videos),
c AS (SELECT query, region, date_extract, channel_id, count(*) AS n FROM f GROUP BY ALL)
SELECT query, region, date_extract, count(*) AS fact_rows, max(rank) AS max_rank,
       count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels,
       (SELECT max(n) FROM c WHERE c.query = f.query AND c.region = f.region
          AND c.date_extract = f.date_extract) / count(*) AS top_channel_share
FROM f GROUP BY query, region, date_extract
