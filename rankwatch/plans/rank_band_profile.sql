WITH f AS (SELECT DISTINCT * FROM videos)
SELECT date_extract, CAST(floor((rank - 1) / 10) + 1 AS INTEGER) AS band, count(*) AS rows,
  avg(view_count) AS avg_views, avg(like_count) AS avg_likes, avg(comment_count) AS avg_comments,
  avg(date_diff('day', CAST(time_published AS DATE), date_extract)) AS avg_age_days,
  count(*) FILTER (WHERE comment_count = 0) / nullif(count(comment_count), 0) AS zero_comment_share
FROM f GROUP BY ALL
