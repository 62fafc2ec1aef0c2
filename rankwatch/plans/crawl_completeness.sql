WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, page_no ORDER BY landed_at, page_id) AS copy
  FROM search_pages WHERE page_no BETWEEN 1 AND 20
),
c AS (
  SELECT *, row_number() OVER w AS seq,
    coalesce(sum(CASE WHEN response.nextPageToken IS NULL THEN 1 ELSE 0 END)
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended
  FROM p WHERE copy = 1
  WINDOW w AS (PARTITION BY query, region, date_extract ORDER BY page_no)
),
u AS (
  SELECT query, region, date_extract, CAST(count(*) AS INTEGER) AS used_pages,
    sum(coalesce(len(response.items), 0)) AS items,
    bool_or(response.nextPageToken IS NULL) AS chain_ended
  FROM c WHERE seq = page_no AND ended = 0 GROUP BY ALL
),
l AS (
  SELECT query, region, date_extract, count(*) AS landed, count(DISTINCT page_no) AS distinct_pages
  FROM search_pages GROUP BY ALL
)
SELECT l.query, l.region, l.date_extract, landed, distinct_pages,
  coalesce(used_pages, 0) AS used_pages, CAST(coalesce(items, 0) AS BIGINT) AS items,
  coalesce(chain_ended, false) AS chain_ended,
  distinct_pages - coalesce(used_pages, 0) AS ignored_pages, landed - distinct_pages AS copies
FROM l LEFT JOIN u USING (query, region, date_extract)
