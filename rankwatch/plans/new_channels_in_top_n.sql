WITH f AS (SELECT * FROM videos WHERE rank <= 10),
first AS (SELECT query, region, channel_id, min(date_extract) AS first_date FROM f GROUP BY ALL)
SELECT first.query, first.region, first.channel_id, first.first_date,
  min({'r': f.rank, 'v': f.video_id}).v AS video_id, min(f.rank) AS rank
FROM first JOIN f ON f.query = first.query AND f.region = first.region AND f.channel_id = first.channel_id
  AND f.date_extract = first.first_date
GROUP BY ALL
