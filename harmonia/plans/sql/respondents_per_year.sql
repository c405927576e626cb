-- Rows per edition plus a NULL-year total row.
SELECT year, CAST(count(*) AS BIGINT) AS responses FROM year_responses GROUP BY year
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT) FROM year_responses
