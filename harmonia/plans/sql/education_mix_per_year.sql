-- Share of each normalised education label within each edition.
SELECT year, education, responses,
       CAST(responses AS DOUBLE) / sum(responses) OVER (PARTITION BY year) AS share
FROM (SELECT year, education, CAST(count(*) AS BIGINT) AS responses FROM {{normalize_education}} GROUP BY year, education)
