-- Share of each normalised os_used label within each edition.
SELECT year, os_used, responses,
       CAST(responses AS DOUBLE) / sum(responses) OVER (PARTITION BY year) AS share
FROM (SELECT year, os_used, CAST(count(*) AS BIGINT) AS responses FROM {{normalize_os}} GROUP BY year, os_used)
