-- Yearly tables 2011-2024 tagged with their survey year.
SELECT *, year AS survey_year FROM year_responses WHERE year BETWEEN 2011 AND 2024
