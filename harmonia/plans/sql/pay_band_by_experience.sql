-- Normalised pay band per stored experience band and edition.
SELECT r.year, r.experience_years, p.annual_compensation_usd, CAST(count(*) AS BIGINT) AS responses
FROM year_responses r JOIN {{normalize_compensation}} p USING (response_no)
GROUP BY r.year, r.experience_years, p.annual_compensation_usd
