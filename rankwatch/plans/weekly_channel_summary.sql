WITH f AS (SELECT *, CAST(date_trunc('week', date_extract) AS DATE) AS week FROM (SELECT DISTINCT * FROM videos)),
s AS (SELECT channel_id, week, query, region, date_extract, min(rank) AS best FROM f GROUP BY ALL),
a AS (
  SELECT channel_id, week, count(DISTINCT (query, region)) AS searches, count(DISTINCT date_extract) AS days_present,
         min(best) AS best_rank, avg(best) AS avg_best_rank
  FROM s GROUP BY ALL
),
v AS (SELECT channel_id, week, count(DISTINCT video_id) AS videos FROM f GROUP BY ALL)
SELECT a.channel_id, a.week, searches, days_present, videos, best_rank, avg_best_rank
FROM a JOIN v USING (channel_id, week)
