-- Trim, lower-case, ',' and '/' to ';', collapse ';' runs, then collapse white space runs.
SELECT response_no, year,
  regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(prog_language_proficient_in, '^\s+|\s+$', '', 'g')), '[,/]', ';', 'g'), ';+', ';', 'g'), '\s+', ' ', 'g') AS used_std,
  regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(prog_language_desired, '^\s+|\s+$', '', 'g')), '[,/]', ';', 'g'), ';+', ';', 'g'), '\s+', ' ', 'g') AS desired_std
FROM year_responses
