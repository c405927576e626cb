-- Users of each language per normalised country and edition, above zero only.
SELECT f.year, c.country, f.language, CAST(count(*) AS BIGINT) AS users
FROM {{flags_by_language}} f JOIN {{normalize_country}} c USING (response_no)
WHERE f.u = 1
GROUP BY f.year, c.country, f.language
