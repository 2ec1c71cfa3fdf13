-- Reference result of the category_lookup query (DuckDB dialect).
SELECT n.food_code, n.category, c.id AS category_id FROM food_nutrition n JOIN food_category c ON n.category = c.name
