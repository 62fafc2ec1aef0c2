SELECT DISTINCT date_extract, 'search_extract_' || strftime(date_extract, '%Y-%m-%d') || '.csv' AS file_name,
  date_extract AS date_from_name
FROM raw_hits
