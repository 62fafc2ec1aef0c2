WITH f AS (SELECT DISTINCT * FROM videos WHERE title IS NOT NULL),
t AS (
  SELECT rank, list_distinct(list_filter(regexp_split_to_array(lower(nfc_normalize(
    replace(replace(replace(replace(replace(title, '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'))),
    '[^\p{L}\p{Nd}]+'), lambda x: length(x) > 0)) AS terms
  FROM f
),
e AS (SELECT rank, unnest(terms) AS term FROM t)
SELECT term, count(*) AS rows, count(*) FILTER (WHERE rank <= 10) AS top_rows,
  (count(*) FILTER (WHERE rank <= 10) / (SELECT count(*) FROM f WHERE rank <= 10))
    / (count(*) / (SELECT count(*) FROM f)) AS lift
FROM e GROUP BY term
