-- Reference result of the grade_labels query (DuckDB dialect).
SELECT product_id, grade,
  CASE grade WHEN 1 THEN 'Good' WHEN 2 THEN '보통' WHEN 3 THEN 'Bad' ELSE '보통' END AS grade_label,
  CASE grade WHEN 1 THEN 'Type S' WHEN 2 THEN 'Type A' WHEN 3 THEN 'Type B' ELSE '미상' END AS zero_type
FROM product_snapshot
