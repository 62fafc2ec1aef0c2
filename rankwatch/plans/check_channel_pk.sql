SELECT channel_id, count(*) AS rows FROM channels GROUP BY channel_id
HAVING channel_id IS NULL OR count(*) > 1
