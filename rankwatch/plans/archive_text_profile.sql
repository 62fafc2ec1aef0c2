WITH l AS (
  SELECT date_extract, 'title' AS column_name, title AS value FROM raw_hits
  UNION ALL SELECT date_extract, 'description', description FROM raw_hits
  UNION ALL SELECT date_extract, 'channel_title', channel_title FROM raw_hits
)
SELECT date_extract, column_name, count(*) AS rows,
  count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value = '') AS empties,
  count(*) FILTER (WHERE value = 'NA') AS na_text,
  count(*) FILTER (WHERE regexp_matches(value, '^\s|\s$')) AS padded,
  count(*) FILTER (WHERE regexp_matches(value, '[\n\r]')) AS multiline,
  count(*) FILTER (WHERE nfc_normalize(value) <> value) AS not_nfc,
  CAST(max(length(value)) AS INTEGER) AS max_chars
FROM l GROUP BY ALL
