-- Responses whose twelve answers equal those of the previous response (by response number) of the edition.
WITH ordered AS (
  SELECT *, lag(response_no) OVER w AS previous_response_no,
         lag(country) OVER w AS p1, lag(sex) OVER w AS p2, lag(age) OVER w AS p3, lag(education) OVER w AS p4,
         lag(occupation) OVER w AS p5, lag(experience_years) OVER w AS p6,
         lag(annual_compensation_usd) OVER w AS p7, lag(job_satisfaction) OVER w AS p8,
         lag(tech_own) OVER w AS p9, lag(os_used) OVER w AS p10,
         lag(prog_language_proficient_in) OVER w AS p11, lag(prog_language_desired) OVER w AS p12
  FROM year_responses
  WINDOW w AS (PARTITION BY year ORDER BY response_no)
)
SELECT response_no, year, previous_response_no FROM ordered
WHERE previous_response_no IS NOT NULL
  AND country IS NOT DISTINCT FROM p1 AND sex IS NOT DISTINCT FROM p2 AND age IS NOT DISTINCT FROM p3
  AND education IS NOT DISTINCT FROM p4 AND occupation IS NOT DISTINCT FROM p5
  AND experience_years IS NOT DISTINCT FROM p6 AND annual_compensation_usd IS NOT DISTINCT FROM p7
  AND job_satisfaction IS NOT DISTINCT FROM p8 AND tech_own IS NOT DISTINCT FROM p9
  AND os_used IS NOT DISTINCT FROM p10 AND prog_language_proficient_in IS NOT DISTINCT FROM p11
  AND prog_language_desired IS NOT DISTINCT FROM p12
