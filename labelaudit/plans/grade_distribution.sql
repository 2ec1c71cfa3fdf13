-- Reference result of the grade_distribution query (DuckDB dialect).
SELECT CASE grade WHEN 1 THEN 'Type S' WHEN 2 THEN 'Type A' WHEN 3 THEN 'Type B' ELSE '미상' END AS zero_type, count(*)::BIGINT AS n
FROM product_snapshot WHERE deleted_at IS NULL GROUP BY 1
