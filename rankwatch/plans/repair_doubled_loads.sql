SELECT DISTINCT * FROM videos
