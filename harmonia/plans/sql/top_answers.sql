-- Twenty most frequent values per edition and column; ties by value, NULL first.
SELECT year, column_name, CAST(rk AS INT) AS rank, value, responses FROM (
  SELECT *, row_number() OVER (PARTITION BY year, column_name
                               ORDER BY responses DESC, value ASC NULLS FIRST) AS rk
  FROM {{answer_value_counts}}
) WHERE rk <= 20
