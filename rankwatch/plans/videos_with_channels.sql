SELECT v.*, c.channel_title
FROM (SELECT DISTINCT * FROM videos) v
JOIN channels c ON c.channel_id = v.channel_id
