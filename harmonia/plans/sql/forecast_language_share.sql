-- Ordinary least-squares line of share on year per language, projected one edition ahead.
SELECT language, CAST(count(*) AS INT) AS points,
  CASE WHEN count(*) >= 2 THEN regr_slope(share, year) END AS slope,
  CASE WHEN count(*) >= 2 THEN regr_intercept(share, year) END AS intercept,
  CASE WHEN count(*) >= 2 THEN regr_intercept(share, year) + regr_slope(share, year) * (max(year) + 1) END AS forecast
FROM {{language_share_per_year}}
GROUP BY language
