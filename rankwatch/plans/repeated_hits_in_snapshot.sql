SELECT query, region, date_extract, video_id, count(*) AS occurrences, min(pos) AS first_pos,
       list_sort(list(pos)) AS positions
FROM raw_hits WHERE video_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
