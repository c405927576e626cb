-- Alternative pay labels in thousands with an en dash; thousands commas optional in the input.
WITH p AS (
  SELECT response_no, year, annual_compensation_usd AS v,
         regexp_extract(annual_compensation_usd, '^([0-9]{1,3}),?000 - ([0-9]{1,3}),?000$', 1) AS a,
         regexp_extract(annual_compensation_usd, '^([0-9]{1,3}),?000 - ([0-9]{1,3}),?000$', 2) AS b
  FROM year_responses
)
SELECT response_no, year,
  CASE WHEN v IS NULL THEN 'Unknown'
       WHEN v = '0' THEN '0'
       WHEN v IN ('<10,000', '<10000') THEN '<10k'
       WHEN v IN ('<20,000', '<20000') THEN '<20k'
       WHEN v IN ('>140,000', '>140000') THEN '>140k'
       WHEN v IN ('>160,000', '>160000') THEN '>160k'
       WHEN v IN ('>200,000', '>200000') THEN '>200k'
       WHEN a <> '' AND a NOT LIKE '0%' AND b NOT LIKE '0%' AND (
              (CAST(b AS INT) - CAST(a AS INT) = 10 AND CAST(a AS INT) BETWEEN 10 AND 160 AND CAST(a AS INT) % 10 = 0)
           OR (CAST(b AS INT) - CAST(a AS INT) = 20 AND CAST(a AS INT) BETWEEN 20 AND 140 AND CAST(a AS INT) % 20 = 0))
         THEN a || 'k' || chr(8211) || b || 'k'
       ELSE 'Other' END AS annual_compensation_usd
FROM p
