WITH o AS (
  SELECT channel_id, channel_title AS observed_title, count(*) AS hits,
         min(date_extract) AS first_seen, max(date_extract) AS last_seen
  FROM raw_hits WHERE channel_id IS NOT NULL AND channel_title IS NOT NULL GROUP BY ALL
)
SELECT o.channel_id, o.observed_title, c.channel_title AS dimension_title, o.hits, o.first_seen, o.last_seen,
  coalesce(trim(nfc_normalize(o.observed_title)) = trim(nfc_normalize(c.channel_title)), false) AS cosmetic
FROM o JOIN channels c ON c.channel_id = o.channel_id
WHERE o.observed_title IS DISTINCT FROM c.channel_title
