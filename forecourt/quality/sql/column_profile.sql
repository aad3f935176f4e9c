SELECT file_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(DISTINCT value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
FROM (
    SELECT *, count(value) OVER (PARTITION BY file_name, column_name, value) AS copies
    FROM {{raw_cells}}
)
GROUP BY ALL
