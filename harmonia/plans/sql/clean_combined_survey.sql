-- Combined table with 'NA' cells blanked, then the alternative age, gender, satisfaction and pay labels.
WITH year_responses AS (
  SELECT response_no, year,
         NULLIF(country, 'NA') AS country, NULLIF(sex, 'NA') AS sex, NULLIF(age, 'NA') AS age,
         NULLIF(education, 'NA') AS education, NULLIF(occupation, 'NA') AS occupation,
         NULLIF(experience_years, 'NA') AS experience_years,
         NULLIF(annual_compensation_usd, 'NA') AS annual_compensation_usd,
         NULLIF(job_satisfaction, 'NA') AS job_satisfaction, NULLIF(tech_own, 'NA') AS tech_own,
         NULLIF(os_used, 'NA') AS os_used, NULLIF(prog_language_proficient_in, 'NA') AS prog_language_proficient_in,
         NULLIF(prog_language_desired, 'NA') AS prog_language_desired
  FROM main.year_responses WHERE year BETWEEN 2011 AND 2024
)
SELECT r.response_no, r.year, r.country, s.sex, a.age, r.education, r.occupation, r.experience_years,
       p.annual_compensation_usd, j.job_satisfaction, r.tech_own, r.os_used,
       r.prog_language_proficient_in, r.prog_language_desired
FROM year_responses r
JOIN {{alt_age_bands}} a USING (response_no)
JOIN {{sex_from_free_text}} s USING (response_no)
JOIN {{alt_satisfaction_levels}} j USING (response_no)
JOIN {{alt_compensation_bands}} p USING (response_no)
