-- Normalised satisfaction against occupation family per edition.
SELECT o.year, o.occupation, s.job_satisfaction, CAST(count(*) AS BIGINT) AS responses
FROM {{normalize_occupation}} o JOIN {{normalize_satisfaction}} s USING (response_no)
GROUP BY o.year, o.occupation, s.job_satisfaction
