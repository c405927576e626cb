-- Ordered keyword rules on the lower-cased education answer.
SELECT response_no, year,
  CASE WHEN education IS NULL OR lower(education) IN ('', 'na', 'null') THEN 'No Answer'
       WHEN regexp_matches(lower(education), '\b(associate|associates)\b') THEN 'Associate Degree'
       WHEN regexp_matches(lower(education), '\b(b\.?s\.?|bachelor|bachelors)\b') THEN 'Bachelor''s Degree'
       WHEN regexp_matches(lower(education), '\b(m\.?s\.?|master|masters)\b') THEN 'Master''s Degree'
       WHEN regexp_matches(lower(education), 'ph\.?d\.?|doctoral|doctorate|jd|md|professional degree') THEN 'Professional Degree'
       WHEN regexp_matches(lower(education), 'secondary|high school|realschule|gymnasium|primary|elementary') THEN 'Secondary School'
       WHEN regexp_matches(lower(education), 'some college|some university') THEN 'Attend University without earning degree'
       WHEN regexp_matches(lower(education), 'no formal|on[- ]the[- ]job training') THEN 'No Formal Training'
       WHEN regexp_matches(lower(education), 'self[- ]taught') THEN 'Self Taught'
       WHEN regexp_matches(lower(education), 'online class|coursera|codecademy|khan academy|udemy|edx|mooc') THEN 'Online Education'
       ELSE 'Others' END AS education
FROM year_responses
