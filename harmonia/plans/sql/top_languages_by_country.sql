-- Three most used languages per non-NULL country and edition, ties by label.
SELECT year, country, CAST(rk AS INT) AS rank, language, users FROM (
  SELECT *, row_number() OVER (PARTITION BY year, country ORDER BY users DESC, language) AS rk
  FROM {{language_users_by_country_year}} WHERE country IS NOT NULL
) WHERE rk <= 3
