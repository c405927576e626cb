-- All editions with respondent id and year as text; answers as stored.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY response_no) AS n
  FROM year_responses WHERE year BETWEEN 2011 AND 2024
)
SELECT md5(CAST(year AS VARCHAR) || CAST(n AS VARCHAR) || CAST(year AS VARCHAR)) AS respondent_id,
       CAST(year AS VARCHAR) AS year, country, sex, age, education, occupation, experience_years,
       annual_compensation_usd, job_satisfaction, tech_own, os_used,
       prog_language_proficient_in, prog_language_desired
FROM numbered
