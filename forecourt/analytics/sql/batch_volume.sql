SELECT file_name, count(*) AS row_count, split_part(file_name, '.', 1) AS batch
FROM survey_rows GROUP BY ALL
