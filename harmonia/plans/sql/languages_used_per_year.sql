-- Responses per edition 2011-2024 whose flag for a language is 1; zero counts kept.
WITH langs(suffix, label, aliases, vetoes) AS (VALUES
  ('js','JavaScript',['javascript','js','node.js','nodejs','es6','ecmascript'],[]::VARCHAR[]),
  ('html_css','HTML/CSS',['html','css','html5','css3','sass','scss','less'],[]::VARCHAR[]),
  ('python','Python',['python','python2','python3'],[]::VARCHAR[]),
  ('sql','SQL',['sql','mysql','postgresql','sqlite','mariadb','tsql','plsql'],[]::VARCHAR[]),
  ('typescript','TypeScript',['typescript','ts'],[]::VARCHAR[]),
  ('java','Java',['java'],['javascript']),
  ('bash_shell','Bash/Shell',['bash','shell','sh','zsh','powershell','ps1'],[]::VARCHAR[]),
  ('csharp','C#',['c#','cs','csharp','.net'],[]::VARCHAR[]),
  ('cpp','C++',['c++','cpp','clang'],[]::VARCHAR[]),
  ('php','PHP',['php'],[]::VARCHAR[]),
  ('go','Go',['go','golang'],[]::VARCHAR[]),
  ('rust','Rust',['rust'],[]::VARCHAR[]),
  ('kotlin','Kotlin',['kotlin'],[]::VARCHAR[]),
  ('ruby','Ruby',['ruby'],[]::VARCHAR[]),
  ('swift','Swift',['swift'],[]::VARCHAR[]),
  ('r','R',['r'],['react','redux']),
  ('dart','Dart',['dart'],[]::VARCHAR[]),
  ('scala','Scala',['scala'],[]::VARCHAR[]),
  ('elixir','Elixir',['elixir'],[]::VARCHAR[])
),
r AS (SELECT year, regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(prog_language_proficient_in, '^\s+|\s+$', '', 'g')), '[,/]', ';', 'g'), ';+', ';', 'g'), '\s+', ' ', 'g') AS s FROM year_responses WHERE year BETWEEN 2011 AND 2024),
long AS (SELECT year, label, CASE WHEN s IS NULL OR s = '' THEN 0 WHEN list_has_any(string_split(s, ';'), aliases) AND NOT list_has_any(string_split(s, ';'), vetoes) THEN 1 END AS f FROM r CROSS JOIN langs)
SELECT CAST(year AS BIGINT) AS year, label AS language, CAST(count(*) FILTER (WHERE f = 1) AS BIGINT) AS total_user
FROM long GROUP BY year, label
ORDER BY year, total_user DESC, language
