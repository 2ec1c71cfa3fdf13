-- Reference result of the claim_violation_flags query (DuckDB dialect).
WITH f AS (
  SELECT food_code, (coalesce(contains(food_name, '0kcal'), false) OR coalesce(contains(food_name, '영칼로리'), false) OR coalesce(contains(food_name, '제로칼로리'), false) OR coalesce(contains(food_name, '무열량'), false)) AS cal, (coalesce(contains(food_name, '슈가프리'), false) OR coalesce(contains(food_name, '무설탕'), false) OR coalesce(contains(food_name, '제로슈거'), false) OR coalesce(contains(food_name, '무당'), false) OR coalesce(contains(food_name, '무가당'), false)) AS sug, (coalesce(contains(food_name, '제로'), false)) AS gen, (coalesce(contains(food_name, '저당'), false) OR coalesce(contains(food_name, '로우슈거'), false) OR coalesce(contains(food_name, '저칼로리'), false) OR coalesce(contains(food_name, '라이트'), false)) AS low, coalesce((CASE WHEN regexp_full_match(regexp_replace(sugar, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(sugar, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(sugar, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) < 0.5, false) AS sugar_ok, coalesce((CASE WHEN regexp_full_match(regexp_replace(calories, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(calories, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(calories, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) < 5.0, false) AS calories_ok
  FROM food_nutrition)
SELECT food_code, sugar_ok, calories_ok,
       ((cal OR (gen AND NOT sug AND NOT low)) AND NOT (sugar_ok AND calories_ok)) OR (sug AND NOT sugar_ok) AS fake_zero
FROM f
