-- Alternative age bands with minors kept apart; everything else Unknown.
SELECT response_no, year,
  CASE WHEN age IN ('<18', '< 20') THEN '<18'
       WHEN age IN ('18-24', '20-24') THEN '18-24'
       WHEN age IN ('25-34', '25-29', '30-34') THEN '25-34'
       WHEN age IN ('35-44', '35-39', '40-44') THEN '35-44'
       WHEN age IN ('45-54', '40-50', '40-49', '45-49', '50-54') THEN '45-54'
       WHEN age = '55-64' THEN '55-64'
       WHEN age IN ('>60', '> 60', '>65', '60+', '51-60', '50-59') THEN '65+'
       ELSE 'Unknown' END AS age
FROM year_responses
