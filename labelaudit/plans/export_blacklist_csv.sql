-- Reference result of the export_blacklist_csv query (DuckDB dialect).
SELECT * FROM product_snapshot WHERE grade = 3 AND deleted_at IS NULL
