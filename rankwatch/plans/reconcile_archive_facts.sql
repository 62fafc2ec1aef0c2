WITH archived AS (
  WITH k AS (SELECT * FROM raw_hits WHERE video_id IS NOT NULL AND channel_id IS NOT NULL),
  f AS (
    SELECT *, row_number() OVER (PARTITION BY query, region, date_extract, video_id ORDER BY pos) AS n FROM k
  )
  SELECT query, region,
    CAST(row_number() OVER (PARTITION BY query, region, date_extract ORDER BY pos) AS INTEGER) AS rank,
    date_extract, video_id, title, description,
    coalesce(CAST(regexp_replace(view_count, '\.0$', '') AS BIGINT), 0) AS view_count,
    coalesce(CAST(regexp_replace(like_count, '\.0$', '') AS INTEGER), 0) AS like_count,
    coalesce(CAST(regexp_replace(comment_count, '\.0$', '') AS INTEGER), 0) AS comment_count,
    CAST(regexp_replace(time_published, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS time_published,
    channel_id
  FROM f WHERE n = 1
),
e AS (SELECT *, count(*) AS expected FROM archived GROUP BY ALL),
l AS (SELECT *, count(*) AS loaded FROM videos GROUP BY ALL),
pairs AS (
  SELECT coalesce(e.query, l.query) AS query, coalesce(e.region, l.region) AS region, coalesce(e.date_extract, l.date_extract) AS date_extract,
    coalesce(expected, 0) AS expected, coalesce(loaded, 0) AS loaded
  FROM e FULL JOIN l ON e.query = l.query AND e.region = l.region AND e.date_extract = l.date_extract AND e.rank = l.rank AND e.video_id = l.video_id
    AND e.title IS NOT DISTINCT FROM l.title AND e.description IS NOT DISTINCT FROM l.description
    AND (e.view_count, e.like_count, e.comment_count) IS NOT DISTINCT FROM (l.view_count, l.like_count, l.comment_count)
    AND e.time_published IS NOT DISTINCT FROM l.time_published AND e.channel_id = l.channel_id
)
SELECT query, region, date_extract, sum(expected)::BIGINT AS expected, sum(loaded)::BIGINT AS loaded, sum(least(expected, loaded))::BIGINT AS matched,
  sum(expected - least(expected, loaded))::BIGINT AS missing_rows, sum(loaded - least(expected, loaded))::BIGINT AS extra_rows
FROM pairs GROUP BY ALL
