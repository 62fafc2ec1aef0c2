WITH d AS (
  SELECT video_id, date_extract, max(view_count) AS views, min(rank) AS best_rank
  FROM videos WHERE view_count IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT *, lag(date_extract) OVER w AS prev_date, lag(views) OVER w AS prev_views, lag(best_rank) OVER w AS prev_best_rank
  FROM d WINDOW w AS (PARTITION BY video_id ORDER BY date_extract)
)
SELECT video_id, date_extract, prev_date, views, views - prev_views AS view_gain,
  (views - prev_views) / date_diff('day', prev_date, date_extract) AS views_per_day, best_rank, prev_best_rank
FROM p WHERE prev_date IS NOT NULL
