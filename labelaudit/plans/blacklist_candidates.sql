-- Reference result of the blacklist_candidates query (DuckDB dialect).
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
), flagged AS (
  SELECT j.*, (coalesce(contains(food_name, '0kcal'), false) OR coalesce(contains(food_name, '영칼로리'), false) OR coalesce(contains(food_name, '제로칼로리'), false) OR coalesce(contains(food_name, '무열량'), false)) AS cal, (coalesce(contains(food_name, '슈가프리'), false) OR coalesce(contains(food_name, '무설탕'), false) OR coalesce(contains(food_name, '제로슈거'), false) OR coalesce(contains(food_name, '무당'), false) OR coalesce(contains(food_name, '무가당'), false)) AS sug, (coalesce(contains(food_name, '제로'), false)) AS gen, (coalesce(contains(food_name, '저당'), false) OR coalesce(contains(food_name, '로우슈거'), false) OR coalesce(contains(food_name, '저칼로리'), false) OR coalesce(contains(food_name, '라이트'), false)) AS low,
         coalesce((CASE WHEN regexp_full_match(regexp_replace(j.sugar, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(j.sugar, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(j.sugar, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) < 0.5, false) AS ps, coalesce((CASE WHEN regexp_full_match(regexp_replace(j.calories, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(j.calories, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(j.calories, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) < 5.0, false) AS pc,
         coalesce((SELECT bool_or(contains(j.raw_text, g.name)) FROM ingredient_master g WHERE g.risk_level = 'PREMIUM'), false) AS premium, coalesce((SELECT bool_or(contains(j.raw_text, g.name)) FROM ingredient_master g WHERE g.risk_level = 'GENERAL'), false) AS synthetic,
         coalesce((SELECT bool_or(contains(j.raw_text, g.name)) FROM ingredient_master g WHERE g.risk_level = 'WARNING' AND g.ingredient_type NOT IN ('COLOR', 'ALLERGEN')), false) AS blood, coalesce((SELECT bool_or(contains(j.raw_text, g.name)) FROM ingredient_master g WHERE g.ingredient_type = 'COLOR'), false) AS additive
  FROM joined j
), graded AS (
  SELECT *,
    ((cal OR (gen AND NOT sug AND NOT low)) AND NOT (ps AND pc)) OR (sug AND NOT ps) AS fake_zero,
    (premium OR synthetic OR blood) AS any_sweetener
  FROM flagged
), final AS (
  SELECT *,
    CAST(CASE WHEN blood OR additive THEN 3
         WHEN NOT fake_zero AND ((ps AND pc AND NOT (cal OR sug OR gen OR low) AND NOT any_sweetener)
              OR (premium AND NOT synthetic AND ps AND (sug OR low OR (pc AND (cal OR gen))))) THEN 1
         WHEN ps OR low OR (fake_zero AND NOT (blood OR additive)) THEN 2 ELSE 3 END AS INTEGER) AS grade,
    fake_zero AND NOT (blood OR additive) AS fake_zero_only,
    ps AND pc AND NOT (cal OR sug OR gen OR low) AND NOT any_sweetener AS natural_zero,
    blood AS blood_sugar_trap, additive AS additive_trap
  FROM graded
)
SELECT food_code, food_name, report_no, raw_text, blood_sugar_trap, additive_trap, fake_zero
FROM final WHERE grade = 3 AND (cal OR sug OR gen OR low)
