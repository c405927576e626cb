-- Seven gender labels from free or multi-select text, compared lower-cased.
SELECT response_no, year,
  CASE WHEN sex IS NULL OR lower(sex) IN ('prefer not to disclose', 'i prefer not to answer', 'i don''t know/not sure')
            OR contains(lower(sex), 'degree') OR contains(lower(sex), 'high schoocollege')
            OR contains(lower(sex), 'primary') OR contains(lower(sex), 'no education') THEN 'Unknown'
       WHEN lower(sex) = 'male' THEN 'Male'
       WHEN lower(sex) = 'female' THEN 'Female'
       WHEN contains(lower(sex), 'non-binary') OR contains(lower(sex), 'genderqueer') OR contains(lower(sex), 'gender non-conforming') THEN 'Non-binary'
       WHEN contains(lower(sex), 'transgender') THEN 'Transgender'
       WHEN contains(lower(sex), 'other') THEN 'Other'
       WHEN contains(lower(sex), ';') THEN 'Multiple'
       ELSE 'Other' END AS sex
FROM year_responses
