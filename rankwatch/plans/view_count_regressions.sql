WITH d AS (
  SELECT video_id, date_extract, max(view_count) AS views FROM videos WHERE view_count IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT *, lag(date_extract) OVER w AS prev_date, lag(views) OVER w AS prev_views
  FROM d WINDOW w AS (PARTITION BY video_id ORDER BY date_extract)
)
SELECT video_id, date_extract, prev_date, views, prev_views, prev_views - views AS decline
FROM p WHERE prev_date IS NOT NULL AND views < prev_views
