WITH s AS (
  SELECT query, region, date_extract, count(*) AS fact_rows FROM videos GROUP BY ALL
),
d AS (
  SELECT query, region, date_extract, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM videos) GROUP BY ALL
),
c AS (
  SELECT query, region, date_extract, CAST(max(n) AS INTEGER) AS copies
  FROM (SELECT query, region, date_extract, rank, count(*) AS n FROM videos GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM s JOIN d USING (query, region, date_extract) JOIN c USING (query, region, date_extract)
WHERE distinct_rows < fact_rows OR copies > 1
