-- Reference result of the watchlist_flags query (DuckDB dialect).
SELECT product_id, premium, synthetic, blood, additive, premium OR synthetic OR blood AS any_sweetener FROM (
  SELECT p.product_id, coalesce((SELECT bool_or(contains(p.raw_materials, g.name)) FROM ingredient_master g WHERE g.risk_level = 'PREMIUM'), false) AS premium, coalesce((SELECT bool_or(contains(p.raw_materials, g.name)) FROM ingredient_master g WHERE g.risk_level = 'GENERAL'), false) AS synthetic,
         coalesce((SELECT bool_or(contains(p.raw_materials, g.name)) FROM ingredient_master g WHERE g.risk_level = 'WARNING' AND g.ingredient_type NOT IN ('COLOR', 'ALLERGEN')), false) AS blood, coalesce((SELECT bool_or(contains(p.raw_materials, g.name)) FROM ingredient_master g WHERE g.ingredient_type = 'COLOR'), false) AS additive
  FROM product_snapshot p)
