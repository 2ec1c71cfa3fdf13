-- Reference result of the additive_flag query (DuckDB dialect).
SELECT report_no, raw_text, coalesce(contains(raw_text, '카라멜색소') OR contains(raw_text, '캐러멜색소'), false) AS warning_additive FROM raw_materials
