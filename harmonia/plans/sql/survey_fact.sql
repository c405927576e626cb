-- One row per response of 2011-2024: id, copied answers, normalised answers and 38 flags.
SELECT i.respondent_id, CAST(r.year AS BIGINT) AS year, r.experience_years, r.tech_own,
       r.prog_language_desired, r.prog_language_proficient_in,
       a.age, c.country, s.sex, e.education, o.occupation, p.annual_compensation_usd,
       j.job_satisfaction, os.os_used,
       u.* EXCLUDE (response_no, year), w.* EXCLUDE (response_no, year)
FROM year_responses r
JOIN {{respondent_ids}} i USING (response_no)
JOIN {{normalize_age}} a USING (response_no)
JOIN {{normalize_country}} c USING (response_no)
JOIN {{normalize_sex}} s USING (response_no)
JOIN {{normalize_education}} e USING (response_no)
JOIN {{normalize_occupation}} o USING (response_no)
JOIN {{normalize_compensation}} p USING (response_no)
JOIN {{normalize_satisfaction}} j USING (response_no)
JOIN {{normalize_os}} os USING (response_no)
JOIN {{used_language_flags}} u USING (response_no)
JOIN {{desired_language_flags}} w USING (response_no)
WHERE r.year BETWEEN 2011 AND 2024
