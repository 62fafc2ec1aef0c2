WITH l AS (
  SELECT *, CASE WHEN epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) <= 600000000 THEN 0 ELSE 1 END AS starts
  FROM video_details WINDOW w AS (PARTITION BY date_extract ORDER BY fetched_at, lookup_id)
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY date_extract ORDER BY fetched_at, lookup_id) AS session FROM l)
SELECT date_extract, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS lookups,
  count(DISTINCT video_id) AS videos, count(*) FILTER (WHERE coalesce(len(response.items), 0) = 0) AS empty
FROM s GROUP BY date_extract, session
