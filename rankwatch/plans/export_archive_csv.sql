SELECT * FROM raw_hits
