WITH v AS (
  SELECT query, region, date_extract, pos, 'view_count' AS column_name, view_count AS value, 9223372036854775807 AS lim FROM raw_hits
  UNION ALL SELECT query, region, date_extract, pos, 'like_count', like_count, 2147483647 FROM raw_hits
  UNION ALL SELECT query, region, date_extract, pos, 'comment_count', comment_count, 2147483647 FROM raw_hits
),
d AS (
  SELECT *, regexp_replace(regexp_replace(value, '\.0$', ''), '^0+([0-9])', '\1') AS digits FROM v WHERE value IS NOT NULL
)
SELECT query, region, date_extract, pos, column_name, value FROM d
WHERE NOT regexp_full_match(value, '[0-9]+(\.0)?')
   OR length(digits) > length(CAST(lim AS VARCHAR))
   OR TRY_CAST(digits AS HUGEINT) > lim
UNION ALL
SELECT query, region, date_extract, pos, 'time_published', time_published FROM raw_hits
WHERE time_published IS NOT NULL AND NOT regexp_full_match(time_published,
  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
