-- Reference result of the stage_funnel query (DuckDB dialect).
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
),
c AS (SELECT j.*, (coalesce(contains(food_name, '0kcal'), false) OR coalesce(contains(food_name, '영칼로리'), false) OR coalesce(contains(food_name, '제로칼로리'), false) OR coalesce(contains(food_name, '무열량'), false)) AS cal, (coalesce(contains(food_name, '슈가프리'), false) OR coalesce(contains(food_name, '무설탕'), false) OR coalesce(contains(food_name, '제로슈거'), false) OR coalesce(contains(food_name, '무당'), false) OR coalesce(contains(food_name, '무가당'), false)) AS sug, (coalesce(contains(food_name, '제로'), false)) AS gen, (coalesce(contains(food_name, '저당'), false) OR coalesce(contains(food_name, '로우슈거'), false) OR coalesce(contains(food_name, '저칼로리'), false) OR coalesce(contains(food_name, '라이트'), false)) AS low, (CASE WHEN regexp_full_match(regexp_replace(j.calories, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(j.calories, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(j.calories, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL AS has_cal, j.category IN (SELECT name FROM food_category) AS known,
             (CASE WHEN j.report_no IS NULL OR regexp_replace(j.report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN NULL WHEN regexp_full_match(regexp_replace(j.report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(CAST(trunc(TRY_CAST(regexp_replace(j.report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(38,10))) AS DECIMAL(38,0)) AS VARCHAR) ELSE regexp_replace(j.report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END) AS rk FROM joined j),
p AS (SELECT * FROM c WHERE (cal OR sug OR gen OR low) AND has_cal AND coalesce(known, false)),
counts AS (
  SELECT 1 AS step, 'loaded' AS stage, (SELECT count(*) FROM food_nutrition) AS row_count
  UNION ALL SELECT 2, 'joined', (SELECT count(*) FROM c)
  UNION ALL SELECT 3, 'claimed', (SELECT count(*) FROM c WHERE cal OR sug OR gen OR low)
  UNION ALL SELECT 4, 'with_calories', (SELECT count(*) FROM c WHERE (cal OR sug OR gen OR low) AND has_cal)
  UNION ALL SELECT 5, 'categorised', (SELECT count(*) FROM p)
  UNION ALL SELECT 6, 'deduplicated', (SELECT count(DISTINCT rk) + count(*) FILTER (WHERE rk IS NULL) FROM p))
SELECT CAST(step AS INTEGER) AS step, stage, row_count::BIGINT AS row_count,
       coalesce(lag(row_count) OVER (ORDER BY step) - row_count, 0)::BIGINT AS dropped
FROM counts
