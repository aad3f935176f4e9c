-- One row per bronze row and column.
SELECT * FROM survey_rows
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
