-- Reference result of the latest_material_rows query (DuckDB dialect).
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
)
SELECT report_no, raw_text, changed_on, ordinal, product_name, maker, product_type FROM latest
