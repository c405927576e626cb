-- Normalised pay band per normalised sex and edition, share within the sex.
SELECT year, sex, annual_compensation_usd, responses,
       CAST(responses AS DOUBLE) / sum(responses) OVER (PARTITION BY year, sex) AS share
FROM (SELECT x.year, x.sex, p.annual_compensation_usd, CAST(count(*) AS BIGINT) AS responses
      FROM {{normalize_sex}} x JOIN {{normalize_compensation}} p USING (response_no)
      GROUP BY x.year, x.sex, p.annual_compensation_usd)
