WITH s AS (
  SELECT query, region, date_extract, video_id, min({'r': rank, 'v': view_count}) AS b
  FROM (SELECT DISTINCT * FROM videos) GROUP BY ALL
),
v AS (SELECT query, region, date_extract, video_id, b.r AS rank, b.v AS view_count FROM s)
SELECT query, region, video_id, date_extract, rank,
  lag(rank) OVER w AS prev_rank,
  lag(rank) OVER w - rank AS rank_gain,
  view_count - lag(view_count) OVER w AS view_gain,
  CAST(date_diff('day', lag(date_extract) OVER w, date_extract) AS INTEGER) AS gap_days
FROM v
WINDOW w AS (PARTITION BY query, region, video_id ORDER BY date_extract)
