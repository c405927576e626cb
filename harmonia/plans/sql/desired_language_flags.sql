-- Nineteen three-valued flags per response: 0 for an empty list, 1 for an alias token without a veto token, else NULL.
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
r AS (SELECT response_no, year, regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(prog_language_desired, '^\s+|\s+$', '', 'g')), '[,/]', ';', 'g'), ';+', ';', 'g'), '\s+', ' ', 'g') AS s FROM year_responses),
long AS (SELECT response_no, year, suffix, CASE WHEN s IS NULL OR s = '' THEN 0 WHEN list_has_any(string_split(s, ';'), aliases) AND NOT list_has_any(string_split(s, ';'), vetoes) THEN 1 END AS f FROM r CROSS JOIN langs)
SELECT response_no, year,
  CAST(max(CASE WHEN suffix = 'js' THEN f END) AS BIGINT) AS prog_language_interested_js,
  CAST(max(CASE WHEN suffix = 'html_css' THEN f END) AS BIGINT) AS prog_language_interested_html_css,
  CAST(max(CASE WHEN suffix = 'python' THEN f END) AS BIGINT) AS prog_language_interested_python,
  CAST(max(CASE WHEN suffix = 'sql' THEN f END) AS BIGINT) AS prog_language_interested_sql,
  CAST(max(CASE WHEN suffix = 'typescript' THEN f END) AS BIGINT) AS prog_language_interested_typescript,
  CAST(max(CASE WHEN suffix = 'java' THEN f END) AS BIGINT) AS prog_language_interested_java,
  CAST(max(CASE WHEN suffix = 'bash_shell' THEN f END) AS BIGINT) AS prog_language_interested_bash_shell,
  CAST(max(CASE WHEN suffix = 'csharp' THEN f END) AS BIGINT) AS prog_language_interested_csharp,
  CAST(max(CASE WHEN suffix = 'cpp' THEN f END) AS BIGINT) AS prog_language_interested_cpp,
  CAST(max(CASE WHEN suffix = 'php' THEN f END) AS BIGINT) AS prog_language_interested_php,
  CAST(max(CASE WHEN suffix = 'go' THEN f END) AS BIGINT) AS prog_language_interested_go,
  CAST(max(CASE WHEN suffix = 'rust' THEN f END) AS BIGINT) AS prog_language_interested_rust,
  CAST(max(CASE WHEN suffix = 'kotlin' THEN f END) AS BIGINT) AS prog_language_interested_kotlin,
  CAST(max(CASE WHEN suffix = 'ruby' THEN f END) AS BIGINT) AS prog_language_interested_ruby,
  CAST(max(CASE WHEN suffix = 'swift' THEN f END) AS BIGINT) AS prog_language_interested_swift,
  CAST(max(CASE WHEN suffix = 'r' THEN f END) AS BIGINT) AS prog_language_interested_r,
  CAST(max(CASE WHEN suffix = 'dart' THEN f END) AS BIGINT) AS prog_language_interested_dart,
  CAST(max(CASE WHEN suffix = 'scala' THEN f END) AS BIGINT) AS prog_language_interested_scala,
  CAST(max(CASE WHEN suffix = 'elixir' THEN f END) AS BIGINT) AS prog_language_interested_elixir
FROM long GROUP BY response_no, year
