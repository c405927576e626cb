-- Users against the previous edition for editions whose previous edition is present.
SELECT c.year, c.language, c.total_user AS users, p.total_user AS prev_users,
       c.total_user - p.total_user AS change,
       CASE WHEN p.total_user <> 0 THEN CAST(c.total_user - p.total_user AS DOUBLE) / p.total_user END AS growth
FROM {{languages_used_per_year}} c JOIN {{languages_used_per_year}} p
  ON p.year = c.year - 1 AND p.language = c.language
