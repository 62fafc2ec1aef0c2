WITH d AS (
  SELECT channel_id, date_extract,
    trim(nfc_normalize(min({'q': query, 'r': region, 'p': pos, 't': channel_title}).t)) AS title
  FROM raw_hits WHERE channel_id IS NOT NULL AND channel_title IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT *, CASE WHEN lag(title) OVER w = title THEN 0 ELSE 1 END AS changed
  FROM d WINDOW w AS (PARTITION BY channel_id ORDER BY date_extract)
),
r AS (SELECT *, sum(changed) OVER (PARTITION BY channel_id ORDER BY date_extract) AS version FROM c),
v AS (SELECT channel_id, version, min(title) AS channel_title, min(date_extract) AS valid_from FROM r GROUP BY ALL)
SELECT channel_id, channel_title, valid_from,
  CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
  lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY channel_id ORDER BY valid_from)
