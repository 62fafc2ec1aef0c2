WITH s AS (SELECT DISTINCT query, region, video_id, date_extract FROM videos),
f AS (SELECT query, region, video_id, min(date_extract) AS first_date FROM s GROUP BY ALL),
c AS (
  SELECT s.query, s.region, CAST(date_trunc('week', f.first_date) AS DATE) AS cohort_week,
         CAST(date_diff('day', f.first_date, s.date_extract) AS INTEGER) AS days_since_first, s.video_id
  FROM s JOIN f USING (query, region, video_id)
),
sizes AS (SELECT query, region, cohort_week, count(*) AS cohort_size FROM c WHERE days_since_first = 0 GROUP BY ALL)
SELECT c.query, c.region, c.cohort_week, c.days_since_first, sizes.cohort_size, count(*) AS present,
       count(*) / sizes.cohort_size AS retention
FROM c JOIN sizes USING (query, region, cohort_week)
WHERE days_since_first BETWEEN 0 AND 27
GROUP BY c.query, c.region, c.cohort_week, c.days_since_first, sizes.cohort_size
