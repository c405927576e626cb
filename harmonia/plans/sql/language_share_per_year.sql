-- Users of each language over all respondents of the edition.
SELECT CAST(year AS BIGINT) AS year, language,
       CAST(count(*) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE u = 1) AS BIGINT) AS total_user,
       CAST(count(*) FILTER (WHERE u = 1) AS DOUBLE) / count(*) AS share
FROM {{flags_by_language}} WHERE year BETWEEN 2011 AND 2024
GROUP BY year, language
