-- Reference result of the watchlist_dictionary query (DuckDB dialect).
SELECT s.surface, s.code, s.priority, CAST(length(s.surface) AS INTEGER) AS length,
  CAST(row_number() OVER (ORDER BY length(s.surface) DESC, s.priority, s.surface, s.code) AS INTEGER) AS match_rank,
  m.risk_level, m.ingredient_type, m.name
FROM ingredient_synonym s JOIN ingredient_master m ON s.code = m.code
