-- Reference result of the tokenize_materials query (DuckDB dialect).
WITH texts AS (SELECT DISTINCT raw_text FROM raw_materials WHERE raw_text IS NOT NULL),
pieces AS (SELECT raw_text, unnest(string_split_regex(raw_text, '[,/・]+')) AS piece FROM texts),
pieces2 AS (SELECT raw_text, t.piece, t.i FROM texts, unnest(string_split_regex(raw_text, '[,/・]+')) WITH ORDINALITY AS t(piece, i)),
toks AS (SELECT raw_text, i, regexp_replace(piece, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS token FROM pieces2)
SELECT raw_text, CAST(row_number() OVER (PARTITION BY raw_text ORDER BY i) AS INTEGER) AS pos, token FROM toks WHERE token <> ''
