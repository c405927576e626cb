-- Wanted against used counts per language and edition 2011-2024.
SELECT CAST(year AS BIGINT) AS year, language,
       CAST(count(*) FILTER (WHERE u = 1) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE w = 1) AS BIGINT) AS interested,
       CAST(count(*) FILTER (WHERE w = 1) - count(*) FILTER (WHERE u = 1) AS BIGINT) AS gap
FROM {{flags_by_language}} WHERE year BETWEEN 2011 AND 2024
GROUP BY year, language
