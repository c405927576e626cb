-- Six age bands; unlisted values pass through.
SELECT response_no, year,
  CASE WHEN age IN ('<18', '< 20', '20-24') THEN '18-24'
       WHEN age IN ('25-29', '30-34') THEN '25-34'
       WHEN age = '35-39' THEN '35-44'
       WHEN age IN ('40-49', '40-50') THEN '45-54'
       WHEN age IN ('50-59', '51-60') THEN '55-64'
       WHEN age IN ('> 60', '>60', '>65') THEN '65+'
       ELSE age END AS age
FROM year_responses
