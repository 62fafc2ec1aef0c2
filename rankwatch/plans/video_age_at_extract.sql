SELECT query, region, date_extract, rank, video_id,
       CAST(date_diff('day', CAST(time_published AS DATE), date_extract) AS INTEGER) AS age_days
FROM (SELECT DISTINCT * FROM videos)
