-- Reference result of the token_frequencies query (DuckDB dialect).
WITH rows_ AS (SELECT raw_text FROM raw_materials WHERE raw_text IS NOT NULL),
pieces AS (SELECT unnest(string_split_regex(raw_text, '[,/・]+')) AS piece FROM rows_),
toks AS (SELECT regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS token FROM pieces)
SELECT token, count(*)::BIGINT AS n FROM toks WHERE token <> '' GROUP BY token
