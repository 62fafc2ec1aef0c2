WITH s AS (SELECT * FROM video_details WHERE part = 'statistics' AND len(response.items) > 0)
SELECT video_id, arg_max(date_extract, (date_extract, fetch_seq)) AS as_of_date,
  arg_max(CAST(response.items[1].statistics.viewCount AS BIGINT), (date_extract, fetch_seq)) AS view_count,
  arg_max(CAST(response.items[1].statistics.likeCount AS BIGINT), (date_extract, fetch_seq)) AS like_count,
  arg_max(CAST(response.items[1].statistics.commentCount AS BIGINT), (date_extract, fetch_seq)) AS comment_count,
  count(*) AS lookups
FROM s GROUP BY video_id
