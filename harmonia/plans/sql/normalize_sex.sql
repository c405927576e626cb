-- Five gender labels, never NULL.
SELECT response_no, year,
  CASE WHEN sex IN ('Male', 'Female', 'Prefer not to disclose') THEN sex
       WHEN sex IN ('Transgender', 'Non-binary', 'Multiple', 'Other') THEN 'Other'
       ELSE 'Unknown' END AS sex
FROM year_responses
