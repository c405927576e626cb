-- Pay labels merged into 20,000-wide bands; the band starts at the multiple of 20,000 not above the lower bound.
WITH p AS (
  SELECT response_no, year, annual_compensation_usd AS v,
         regexp_extract(annual_compensation_usd, '^([0-9]{2,3}),000 - ([0-9]{2,3}),000$', 1) AS lo_k,
         regexp_extract(annual_compensation_usd, '^([0-9]{2,3}),000 - ([0-9]{2,3}),000$', 2) AS hi_k
  FROM year_responses
)
SELECT response_no, year,
  CASE WHEN v IS NULL OR v IN ('null', 'Other (please specify)') THEN 'Unknown'
       WHEN v IN ('0', '<20,000', '10,000 - 20,000') THEN '0-20,000'
       WHEN v = '<10,000' THEN '<10,000'
       WHEN lo_k <> '' AND (
              (CAST(hi_k AS INT) - CAST(lo_k AS INT) = 10 AND CAST(lo_k AS INT) BETWEEN 20 AND 190 AND CAST(lo_k AS INT) % 10 = 0)
           OR (CAST(hi_k AS INT) - CAST(lo_k AS INT) = 20 AND CAST(lo_k AS INT) BETWEEN 20 AND 140 AND CAST(lo_k AS INT) % 20 = 0))
         THEN format('{:,}-{:,}', (CAST(lo_k AS INT) // 20) * 20000, (CAST(lo_k AS INT) // 20) * 20000 + 20000)
       WHEN v = '>140,000' THEN '140,000+'
       WHEN v = '>160,000' THEN '160,000+'
       WHEN v = '>200,000' THEN '200,000+'
       ELSE 'Preferred not to disclose' END AS annual_compensation_usd
FROM p
