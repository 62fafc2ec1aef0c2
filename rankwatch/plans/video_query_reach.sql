SELECT video_id, date_extract,
  count(DISTINCT (query, region)) AS searches,
  count(DISTINCT query) AS queries,
  count(DISTINCT region) AS regions,
  min(rank) AS best_rank,
  count(DISTINCT (query, region)) FILTER (WHERE rank <= 10) AS top10_searches
FROM videos WHERE rank <= 100
GROUP BY video_id, date_extract
