WITH p AS (
  SELECT *, date_diff('day', date_extract, CAST(timezone('UTC', landed_at) AS DATE)) AS delay_days FROM search_pages
)
SELECT date_extract, count(*) AS pages, count(DISTINCT (query, region)) AS snapshots,
  count(*) FILTER (WHERE delay_days > 1) AS late_pages,
  CAST(max(delay_days) AS INTEGER) AS max_delay_days,
  count(*) - count(DISTINCT (query, region, page_no)) AS copies
FROM p GROUP BY date_extract
