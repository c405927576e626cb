-- Share of each normalised occupation label within each edition.
SELECT year, occupation, responses,
       CAST(responses AS DOUBLE) / sum(responses) OVER (PARTITION BY year) AS share
FROM (SELECT year, occupation, CAST(count(*) AS BIGINT) AS responses FROM {{normalize_occupation}} GROUP BY year, occupation)
