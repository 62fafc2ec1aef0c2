WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, page_no ORDER BY landed_at, page_id) AS copy
  FROM search_pages WHERE page_no BETWEEN 1 AND 20
),
c AS (
  SELECT *, row_number() OVER w AS seq,
    coalesce(sum(CASE WHEN response.nextPageToken IS NULL THEN 1 ELSE 0 END)
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended,
    coalesce(sum(coalesce(len(response.items), 0))
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS item_offset
  FROM p WHERE copy = 1
  WINDOW w AS (PARTITION BY query, region, date_extract ORDER BY page_no)
)
SELECT query, region, date_extract, page_no, page_id, CAST(coalesce(len(response.items), 0) AS BIGINT) AS n_items,
  CAST(item_offset AS BIGINT) AS item_offset, response.nextPageToken IS NULL AS last_page
FROM c WHERE seq = page_no AND ended = 0
