-- Reference result of the longest_name_dedup query (DuckDB dialect).
WITH k AS (SELECT (CASE WHEN report_no IS NULL OR regexp_replace(report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN NULL WHEN regexp_full_match(regexp_replace(report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(CAST(trunc(TRY_CAST(regexp_replace(report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,10))) AS DECIMAL(38,0)) AS VARCHAR) ELSE regexp_replace(report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END) AS report_no, food_code, food_name FROM food_nutrition)
SELECT report_no, food_code, food_name FROM (
  SELECT *, row_number() OVER (PARTITION BY report_no ORDER BY coalesce(length(food_name), 0) DESC, food_code NULLS FIRST, food_name NULLS FIRST) AS rn
  FROM k WHERE report_no IS NOT NULL) WHERE rn = 1
UNION ALL SELECT report_no, food_code, food_name FROM k WHERE report_no IS NULL
