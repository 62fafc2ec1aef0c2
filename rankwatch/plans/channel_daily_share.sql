WITH f AS (SELECT DISTINCT * FROM videos WHERE rank <= 100),
c AS (SELECT channel_id, date_extract, count(*) AS slots, sum(1.0 / rank) AS w FROM f GROUP BY ALL)
SELECT channel_id, date_extract, slots,
  slots / sum(slots) OVER (PARTITION BY date_extract) AS slot_share,
  w / sum(w) OVER (PARTITION BY date_extract) AS weighted_share
FROM c
