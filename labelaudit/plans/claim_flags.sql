-- Reference result of the claim_flags query (DuckDB dialect).
SELECT * FROM (SELECT food_code, food_name, (coalesce(contains(food_name, '0kcal'), false) OR coalesce(contains(food_name, '영칼로리'), false) OR coalesce(contains(food_name, '제로칼로리'), false) OR coalesce(contains(food_name, '무열량'), false)) AS cal, (coalesce(contains(food_name, '슈가프리'), false) OR coalesce(contains(food_name, '무설탕'), false) OR coalesce(contains(food_name, '제로슈거'), false) OR coalesce(contains(food_name, '무당'), false) OR coalesce(contains(food_name, '무가당'), false)) AS sug, (coalesce(contains(food_name, '제로'), false)) AS gen, (coalesce(contains(food_name, '저당'), false) OR coalesce(contains(food_name, '로우슈거'), false) OR coalesce(contains(food_name, '저칼로리'), false) OR coalesce(contains(food_name, '라이트'), false)) AS low FROM food_nutrition) WHERE cal OR sug OR gen OR low
