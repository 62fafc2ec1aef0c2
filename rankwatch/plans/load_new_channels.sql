WITH k AS (SELECT * FROM raw_hits WHERE video_id IS NOT NULL AND channel_id IS NOT NULL),
f AS (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, video_id ORDER BY pos) AS n FROM k
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract ORDER BY pos) AS rank FROM f WHERE n = 1
)
SELECT channel_id,
  min({'d': date_extract, 'q': query, 'g': region, 'k': rank, 't': channel_title}).t AS channel_title
FROM r WHERE channel_id NOT IN (SELECT channel_id FROM channels)
GROUP BY channel_id
