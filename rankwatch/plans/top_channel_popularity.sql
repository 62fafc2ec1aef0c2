WITH f AS (SELECT DISTINCT * FROM videos WHERE rank <= 100)
SELECT f.query, f.region, f.date_extract, f.channel_id, c.channel_title,
       min(f.rank) AS best_rank,
       count(DISTINCT f.video_id) AS videos,
       CAST(coalesce(sum(f.view_count), 0) AS BIGINT) AS total_views
FROM f LEFT JOIN channels c ON c.channel_id = f.channel_id
GROUP BY f.query, f.region, f.date_extract, f.channel_id, c.channel_title
