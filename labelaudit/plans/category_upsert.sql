-- Reference result of the category_upsert query (DuckDB dialect).
WITH incoming AS (SELECT DISTINCT category AS name FROM food_nutrition WHERE category IS NOT NULL),
new AS (SELECT name FROM incoming WHERE name NOT IN (SELECT name FROM food_category))
SELECT id, name FROM food_category
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM food_category) + row_number() OVER (ORDER BY name) AS id, name FROM new
