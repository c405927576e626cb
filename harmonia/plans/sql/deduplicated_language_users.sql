-- Language users per edition counted over the responses that do not repeat their predecessor.
WITH repeats AS ({{repeated_submissions}}),
year_responses AS (
  SELECT * FROM main.year_responses WHERE response_no NOT IN (SELECT response_no FROM repeats)
)
SELECT * FROM {{languages_used_per_year}}
