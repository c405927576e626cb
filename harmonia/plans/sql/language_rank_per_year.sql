-- Languages ranked by users within each edition; ties share a rank.
SELECT year, language, total_user,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_user DESC) AS INT) AS rank
FROM {{languages_used_per_year}}
