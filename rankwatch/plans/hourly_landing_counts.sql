SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', landed_at)) AS window_start,
  time_bucket(INTERVAL 1 HOUR, timezone('UTC', landed_at)) + INTERVAL 1 HOUR AS window_end,
  count(*) AS pages, CAST(sum(coalesce(len(response.items), 0)) AS BIGINT) AS items,
  count(DISTINCT (query, region, date_extract)) AS snapshots,
  count(*) FILTER (WHERE date_diff('day', date_extract, CAST(timezone('UTC', landed_at) AS DATE)) > 1) AS late_pages
FROM search_pages GROUP BY ALL
