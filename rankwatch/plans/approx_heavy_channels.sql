WITH c AS (SELECT channel_id, count(*) AS hits FROM raw_hits WHERE channel_id IS NOT NULL GROUP BY ALL),
t AS (SELECT sum(hits) AS total FROM c)
SELECT channel_id, hits, hits / total AS share FROM c, t WHERE hits >= 0.01 * total
