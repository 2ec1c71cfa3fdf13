-- Reference result of the key_audit query (DuckDB dialect).
WITH k AS (SELECT NULLIF(regexp_replace(regexp_replace(report_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '\.0$', ''), '') AS k FROM food_nutrition)
SELECT count(*)::BIGINT AS row_count, count(*) FILTER (WHERE k IS NULL)::BIGINT AS null_keys, count(k)::BIGINT AS present_keys,
       count(DISTINCT k)::BIGINT AS distinct_keys,
       (count(*) - count(DISTINCT k) - CASE WHEN count(*) FILTER (WHERE k IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS surplus_with_nulls,
       (count(k) - count(DISTINCT k))::BIGINT AS surplus_nonnull
FROM k
