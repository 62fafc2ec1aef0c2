WITH f AS (SELECT DISTINCT * FROM videos),
c AS (
  SELECT query, region, date_extract, channel_id,
         count(DISTINCT CASE WHEN rank <= 100 THEN video_id END) AS in_top_n,
         count(DISTINCT video_id) AS in_search,
         min(rank) AS best_rank
  FROM f GROUP BY query, region, date_extract, channel_id
),
leader AS (
  SELECT query, region, date_extract, min(channel_id) AS leader
  FROM f WHERE rank = 1 GROUP BY query, region, date_extract
)
SELECT c.*,
       row_number() OVER (PARTITION BY c.query, c.region, c.date_extract
                          ORDER BY in_top_n DESC, best_rank, channel_id) = 1 AS is_most_present,
       coalesce(l.leader = c.channel_id, false) AS is_leader
FROM c LEFT JOIN leader l USING (query, region, date_extract)
