-- Nineteen labelled used flags per response of 2011-2024 (NULL flags kept).
SELECT CAST(f.year AS BIGINT) AS year, i.respondent_id, f.language, CAST(f.u AS BIGINT) AS col_resp
FROM {{flags_by_language}} f JOIN {{respondent_ids}} i USING (response_no)
WHERE f.year BETWEEN 2011 AND 2024
