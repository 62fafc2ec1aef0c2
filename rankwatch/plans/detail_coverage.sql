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
h AS (
  SELECT date_extract, unnest(response.items).id.videoId AS video_id
  FROM c WHERE seq = page_no AND ended = 0
),
lk AS (
  SELECT date_extract, video_id,
    count(*) FILTER (WHERE part = 'snippet') AS snippets,
    count(*) FILTER (WHERE part = 'statistics') AS stats,
    arg_min(coalesce(len(response.items), 0) = 0, fetch_seq) FILTER (WHERE part = 'snippet') AS snippet_empty,
    arg_min(coalesce(len(response.items), 0) = 0, fetch_seq) FILTER (WHERE part = 'statistics') AS stats_empty
  FROM video_details GROUP BY ALL
),
cov AS (
  SELECT h.date_extract,
    count(*) FILTER (WHERE h.video_id <> '') AS video_hits,
    count(*) FILTER (WHERE h.video_id <> '' AND coalesce(snippets, 0) = 0) AS no_snippet,
    count(*) FILTER (WHERE h.video_id <> '' AND coalesce(stats, 0) = 0) AS no_statistics,
    count(*) FILTER (WHERE h.video_id <> '' AND (coalesce(snippet_empty, false) OR coalesce(stats_empty, false))) AS empty_items
  FROM h LEFT JOIN lk USING (date_extract, video_id)
  GROUP BY h.date_extract
),
x AS (
  SELECT date_extract, count(*) - count(DISTINCT (video_id, part)) AS extra_lookups FROM video_details GROUP BY ALL
)
SELECT cov.*, coalesce(x.extra_lookups, 0) AS extra_lookups FROM cov LEFT JOIN x USING (date_extract)
