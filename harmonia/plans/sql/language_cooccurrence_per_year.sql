-- Respondents per edition whose flags for both languages of a pair are 1.
SELECT a.year, a.language AS language_a, b.language AS language_b, CAST(count(*) AS BIGINT) AS both
FROM {{flags_by_language}} a JOIN {{flags_by_language}} b
  ON a.response_no = b.response_no AND a.language < b.language
WHERE a.u = 1 AND b.u = 1
GROUP BY a.year, a.language, b.language
