-- Reference result of the nutrition_materials_join query (DuckDB dialect).
WITH m AS (
  SELECT NULLIF(regexp_replace(regexp_replace(report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '\.0$', ''), '') AS report_no, product_name, maker, product_type, raw_text, ordinal, changed_on,
         (CASE WHEN regexp_full_match(regexp_replace(changed_on, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(changed_on, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(changed_on, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS d, (CASE WHEN regexp_full_match(regexp_replace(ordinal, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(ordinal, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(ordinal, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS o
  FROM raw_materials
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_no, raw_text
      ORDER BY d DESC NULLS LAST, o DESC NULLS LAST, product_name DESC NULLS LAST, maker DESC NULLS LAST,
               product_type DESC NULLS LAST, changed_on DESC NULLS LAST, ordinal DESC NULLS LAST) AS rn
    FROM m WHERE report_no IS NOT NULL
  ) WHERE rn = 1
), rollup AS (
  SELECT report_no,
         coalesce(string_agg(raw_text, ', ' ORDER BY d NULLS FIRST, o NULLS FIRST, raw_text NULLS FIRST, product_name NULLS FIRST, maker NULLS FIRST, product_type NULLS FIRST) FILTER (WHERE raw_text IS NOT NULL), '') AS raw_text,
         first(product_name ORDER BY d NULLS FIRST, o NULLS FIRST, raw_text NULLS FIRST, product_name NULLS FIRST, maker NULLS FIRST, product_type NULLS FIRST) FILTER (WHERE product_name IS NOT NULL) AS product_name,
         first(maker ORDER BY d NULLS FIRST, o NULLS FIRST, raw_text NULLS FIRST, product_name NULLS FIRST, maker NULLS FIRST, product_type NULLS FIRST) FILTER (WHERE maker IS NOT NULL) AS maker,
         first(product_type ORDER BY d NULLS FIRST, o NULLS FIRST, raw_text NULLS FIRST, product_name NULLS FIRST, maker NULLS FIRST, product_type NULLS FIRST) FILTER (WHERE product_type IS NOT NULL) AS product_type
  FROM latest GROUP BY report_no
), joined AS (
  SELECT n.food_code, n.food_name, n.category, NULLIF(regexp_replace(regexp_replace(n.report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '\.0$', ''), '') AS report_no, n.calories, n.sugar, n.sodium,
         r.product_name, r.maker, r.product_type, r.raw_text
  FROM food_nutrition n JOIN rollup r ON NULLIF(regexp_replace(regexp_replace(n.report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '\.0$', ''), '') = r.report_no
)
SELECT food_code, food_name, category, report_no, product_name, maker, product_type, raw_text, calories, sugar FROM joined
