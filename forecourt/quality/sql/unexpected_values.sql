SELECT file_name, column_name, value AS found_value, row_count, share_pct
FROM (
    SELECT file_name, column_name, value, count(*) AS row_count,
           100.0 * count(*) / sum(count(*)) OVER (PARTITION BY file_name, column_name) AS share_pct
    FROM {{raw_cells}}
    WHERE column_name IN ('product', 'region', 'state') AND value IS NOT NULL
    GROUP BY file_name, column_name, value
) AS found
ANTI JOIN {{valid_codes}} AS codes ON codes.column_name = found.column_name AND code = value
