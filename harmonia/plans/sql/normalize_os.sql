-- Operating systems reduced to three families and three other labels.
SELECT response_no, year,
  CASE WHEN os_used IS NULL THEN 'Not specified'
       WHEN os_used IN ('Windows', 'Windows 10', 'Windows 8', 'Windows 7', 'Windows Vista', 'Windows XP') THEN 'Windows'
       WHEN os_used IN ('Mac OS X', 'Mac OS') THEN 'macOS'
       WHEN os_used IN ('Ubuntu', 'Mint', 'Fedora', 'Debian', 'Linux', 'Other Linux') THEN 'Linux'
       WHEN os_used IN ('Dogs', 'Cats') THEN 'Invalid response'
       ELSE 'Other' END AS os_used
FROM year_responses
