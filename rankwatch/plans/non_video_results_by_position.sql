SELECT date_extract, CAST(floor((pos - 1) / 50) + 1 AS INTEGER) AS band, count(*) AS hits,
  count(*) FILTER (WHERE video_id IS NULL) AS non_video,
  count(*) FILTER (WHERE video_id = '') AS empty_id,
  count(*) FILTER (WHERE video_id IS NULL) / count(*) AS share
FROM raw_hits GROUP BY ALL
