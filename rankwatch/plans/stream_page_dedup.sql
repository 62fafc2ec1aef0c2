SELECT query, region, date_extract, page_no,
  arg_min(page_id, (landed_at, page_id)) AS page_id, min(landed_at) AS first_landed_at, count(*) AS copies
FROM search_pages GROUP BY query, region, date_extract, page_no
