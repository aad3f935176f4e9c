SELECT year, month, file_name, count(*) AS row_count, count(*) OVER holders AS file_count,
       100.0 * count(*) / sum(count(*)) OVER holders AS share_pct,
       file_name = min(file_name) OVER holders AS survives
FROM {{typed_rows}}
GROUP BY year, month, file_name
WINDOW holders AS (PARTITION BY year, month)
QUALIFY file_count > 1
