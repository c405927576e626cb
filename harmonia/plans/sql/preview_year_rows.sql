-- The twenty smallest response numbers of each edition.
SELECT response_no, year, country, sex, age, education, occupation, experience_years,
       annual_compensation_usd, job_satisfaction, tech_own, os_used,
       prog_language_proficient_in, prog_language_desired
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY response_no) AS rk FROM year_responses)
WHERE rk <= 20
