-- Alternative case-insensitive satisfaction scale.
WITH t AS (SELECT response_no, year, job_satisfaction AS v, lower(job_satisfaction) AS s FROM year_responses)
SELECT response_no, year,
  CASE WHEN v IS NULL THEN 'Unknown'
       WHEN s IN ('very satisfied', 'extremely satisfied', 'i love my job', 'love my job', 'so happy it hurts') THEN 'Very satisfied'
       WHEN s IN ('moderately satisfied', '7', '8', '9', '10', 'i''m somewhat satisfied with my job', 'i enjoy going to work') THEN 'Moderately satisfied'
       WHEN s IN ('slightly satisfied', '6') THEN 'Slightly satisfied'
       WHEN contains(s, 'neither satisfied nor dissatisfied') OR s IN ('5', 'it''s a paycheck', 'its a paycheck', 'it pays the bills', 'i don''t have a job', 'i wish i had a job!') THEN 'Neutral'
       WHEN s = 'slightly dissatisfied' THEN 'Slightly dissatisfied'
       WHEN s IN ('moderately dissatisfied', 'i''m somewhat dissatisfied with my job') THEN 'Moderately dissatisfied'
       WHEN s IN ('very dissatisfied', '0', '1', '2', '3', '4', 'extremely dissatisfied', 'i''m not happy in my job', 'i hate my job', 'hate my job', 'fml') THEN 'Very dissatisfied'
       ELSE 'Other' END AS job_satisfaction
FROM t
