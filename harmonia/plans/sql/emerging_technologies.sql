-- Users of every listed technology per edition, its first edition and the change of its share.
WITH lists AS (
  SELECT response_no, year, CASE WHEN lower(regexp_replace(prog_language_proficient_in, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) NOT IN ('na', 'n/a', 'null', 'unknown')
    THEN used_std END AS listed
  FROM year_responses JOIN (SELECT response_no, used_std FROM {{standardize_language_lists}}) USING (response_no)
), items AS (
  SELECT DISTINCT response_no, year, trim(item) AS technology FROM lists, unnest(string_split(listed, ';')) AS u(item) WHERE trim(item) <> ''
), counts AS (
  SELECT year, technology, count(*) AS users FROM items GROUP BY ALL
), totals AS (
  SELECT year, count(*) AS n FROM year_responses GROUP BY year
)
SELECT c.year, c.technology, c.users, c.users / t.n AS share,
       (SELECT min(year) FROM counts f WHERE f.technology = c.technology) AS first_year,
       CASE WHEN b.n IS NOT NULL THEN c.users / t.n - coalesce(p.users / b.n, 0) END AS share_change
FROM counts c JOIN totals t USING (year)
LEFT JOIN totals b ON b.year = c.year - 1
LEFT JOIN counts p ON p.year = c.year - 1 AND p.technology = c.technology
