WITH seen AS (
  SELECT video_id, max(date_extract) AS last_lookup, max(date_extract) FILTER (len(response.items) > 0) AS last_found
  FROM video_details WHERE video_id IS NOT NULL GROUP BY video_id
),
facts AS (SELECT video_id, count(*) AS n FROM videos WHERE title IS NOT NULL OR description IS NOT NULL GROUP BY ALL),
hits AS (SELECT video_id, count(*) AS n FROM raw_hits WHERE title IS NOT NULL OR description IS NOT NULL GROUP BY ALL)
SELECT s.*, coalesce(f.n, 0) AS fact_rows, coalesce(h.n, 0) AS archive_rows
FROM seen s LEFT JOIN facts f USING (video_id) LEFT JOIN hits h USING (video_id)
WHERE last_found IS NULL OR last_found < last_lookup
