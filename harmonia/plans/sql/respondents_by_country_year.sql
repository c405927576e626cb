-- Respondents per normalised country and edition; rank is 1 + groups with strictly more.
SELECT year, country, responses,
       CAST(rank() OVER (PARTITION BY year ORDER BY responses DESC) AS INT) AS rank
FROM (SELECT year, country, CAST(count(*) AS BIGINT) AS responses FROM {{normalize_country}} GROUP BY year, country)
