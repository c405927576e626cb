-- Rows per edition, answer column and value (NULL is a value).
SELECT year, column_name, value, CAST(count(*) AS BIGINT) AS responses FROM (
  SELECT year, 'country' AS column_name, country AS value FROM year_responses UNION ALL
  SELECT year, 'sex', sex FROM year_responses UNION ALL
  SELECT year, 'age', age FROM year_responses UNION ALL
  SELECT year, 'education', education FROM year_responses UNION ALL
  SELECT year, 'occupation', occupation FROM year_responses UNION ALL
  SELECT year, 'experience_years', experience_years FROM year_responses UNION ALL
  SELECT year, 'annual_compensation_usd', annual_compensation_usd FROM year_responses UNION ALL
  SELECT year, 'job_satisfaction', job_satisfaction FROM year_responses UNION ALL
  SELECT year, 'tech_own', tech_own FROM year_responses UNION ALL
  SELECT year, 'os_used', os_used FROM year_responses UNION ALL
  SELECT year, 'prog_language_proficient_in', prog_language_proficient_in FROM year_responses UNION ALL
  SELECT year, 'prog_language_desired', prog_language_desired FROM year_responses
) GROUP BY year, column_name, value
