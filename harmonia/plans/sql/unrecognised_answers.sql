-- Stored answers whose normalised value is the label for everything that no rule recognises.
SELECT r.year, 'sex' AS question, r.sex AS answer, count(*) AS responses
FROM year_responses r JOIN {{normalize_sex}} n USING (response_no)
WHERE r.sex IS NOT NULL AND n.sex = 'Unknown' GROUP BY ALL
UNION ALL
SELECT r.year, 'education' AS question, r.education AS answer, count(*) AS responses
FROM year_responses r JOIN {{normalize_education}} n USING (response_no)
WHERE r.education IS NOT NULL AND n.education = 'Others' GROUP BY ALL
UNION ALL
SELECT r.year, 'occupation' AS question, r.occupation AS answer, count(*) AS responses
FROM year_responses r JOIN {{normalize_occupation}} n USING (response_no)
WHERE r.occupation IS NOT NULL AND n.occupation = 'Other' GROUP BY ALL
UNION ALL
SELECT r.year, 'annual_compensation_usd' AS question, r.annual_compensation_usd AS answer, count(*) AS responses
FROM year_responses r JOIN {{normalize_compensation}} n USING (response_no)
WHERE r.annual_compensation_usd IS NOT NULL AND n.annual_compensation_usd = 'Preferred not to disclose' GROUP BY ALL
UNION ALL
SELECT r.year, 'job_satisfaction' AS question, r.job_satisfaction AS answer, count(*) AS responses
FROM year_responses r JOIN {{normalize_satisfaction}} n USING (response_no)
WHERE r.job_satisfaction IS NOT NULL AND n.job_satisfaction = 'Other' GROUP BY ALL
UNION ALL
SELECT r.year, 'os_used' AS question, r.os_used AS answer, count(*) AS responses
FROM year_responses r JOIN {{normalize_os}} n USING (response_no)
WHERE r.os_used IS NOT NULL AND n.os_used = 'Other' GROUP BY ALL
UNION ALL
SELECT r.year, 'age' AS question, r.age AS answer, count(*) AS responses
FROM year_responses r JOIN {{normalize_age}} n USING (response_no)
WHERE r.age IS NOT NULL AND n.age NOT IN ('18-24', '25-34', '35-44', '45-54', '55-64', '65+') GROUP BY ALL
