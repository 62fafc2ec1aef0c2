SELECT query, region, date_extract, pos, time_published,
  CAST(regexp_replace(time_published, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS published_at
FROM raw_hits
