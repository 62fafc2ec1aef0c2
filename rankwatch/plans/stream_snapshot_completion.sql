WITH p AS (
  SELECT query, region, date_extract, page_no, min(landed_at) AS landed,
         bool_or(response.nextPageToken IS NULL) AS is_last
  FROM search_pages WHERE page_no BETWEEN 1 AND 20 GROUP BY ALL
),
c AS (
  SELECT *, row_number() OVER (PARTITION BY query, region, date_extract ORDER BY page_no) AS seq,
         max(landed) OVER (PARTITION BY query, region, date_extract ORDER BY page_no) AS landed_so_far
  FROM p
),
k AS (
  SELECT query, region, date_extract, min(page_no) AS k
  FROM c WHERE seq = page_no AND (is_last OR page_no = 20) GROUP BY ALL
)
SELECT k.query, k.region, k.date_extract, CAST(k.k AS INTEGER) AS pages, c.landed_so_far AS completed_at
FROM k JOIN c ON c.query = k.query AND c.region = k.region AND c.date_extract = k.date_extract AND c.page_no = k.k
