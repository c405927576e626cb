-- Position of each response within its edition and the MD5 id built from it.
WITH numbered AS (
  SELECT response_no, year,
         row_number() OVER (PARTITION BY year ORDER BY response_no) AS n
  FROM year_responses
)
SELECT response_no, year, CAST(n AS BIGINT) AS n,
       md5(CAST(year AS VARCHAR) || CAST(n AS VARCHAR) || CAST(year AS VARCHAR)) AS respondent_id
FROM numbered
