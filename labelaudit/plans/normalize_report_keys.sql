-- Reference result of the normalize_report_keys query (DuckDB dialect).
SELECT * FROM (
  SELECT NULLIF(regexp_replace(regexp_replace(report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '\.0$', ''), '') AS report_no, product_name, maker, product_type, raw_text, ordinal, changed_on FROM raw_materials
) WHERE report_no IS NOT NULL
