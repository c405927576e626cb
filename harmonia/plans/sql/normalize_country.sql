-- Country aliases merged; NA spellings to NULL.
SELECT response_no, year,
  CASE WHEN country IN ('United States of America', 'USA') THEN 'United States'
       WHEN country = 'United Kingdom of Great Britain and Northern Ireland' THEN 'United Kingdom'
       WHEN country = 'Russian Federation' THEN 'Russia'
       WHEN country = 'Iran, Islamic Republic of...' THEN 'Iran'
       WHEN country = 'Viet Nam' THEN 'Vietnam'
       WHEN country IN ('Korea South', 'Republic of Korea') THEN 'South Korea'
       WHEN country = 'Slovak Republic' THEN 'Slovakia'
       WHEN country = 'Bosnia Herzegovina' THEN 'Bosnia and Herzegovina'
       WHEN country = 'Hong Kong (S.A.R.)' THEN 'Hong Kong'
       WHEN country IN ('NA', 'N/A') THEN NULL
       ELSE country END AS country
FROM year_responses
