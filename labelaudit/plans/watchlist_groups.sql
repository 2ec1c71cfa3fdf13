-- Reference result of the watchlist_groups query (DuckDB dialect).
SELECT grp, name, min(code) AS code FROM (
  SELECT 'premium' AS grp, name, code FROM ingredient_master WHERE risk_level = 'PREMIUM'
  UNION ALL SELECT 'synthetic', name, code FROM ingredient_master WHERE risk_level = 'GENERAL'
  UNION ALL SELECT 'blood', name, code FROM ingredient_master WHERE risk_level = 'WARNING' AND ingredient_type NOT IN ('COLOR', 'ALLERGEN')
  UNION ALL SELECT 'additive', name, code FROM ingredient_master WHERE ingredient_type = 'COLOR'
) GROUP BY grp, name
