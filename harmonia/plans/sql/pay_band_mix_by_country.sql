-- Normalised pay band per normalised country (NULL a group) and edition.
SELECT c.year, c.country, p.annual_compensation_usd, CAST(count(*) AS BIGINT) AS responses
FROM {{normalize_country}} c JOIN {{normalize_compensation}} p USING (response_no)
GROUP BY c.year, c.country, p.annual_compensation_usd
