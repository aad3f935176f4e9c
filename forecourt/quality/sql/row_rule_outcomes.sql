-- The 14 rules on rows, per bronze file and per delivery.
WITH raw AS (
    SELECT * FROM survey_rows UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM survey_updates
), counts AS (
    SELECT file_name, delivery_no, cells.column_name, count(*) AS row_count,
           count(*) - count(value) AS missing, count(value) - count(code) AS unlisted
    FROM (
        SELECT * FROM raw
        UNPIVOT INCLUDE NULLS (
            value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, delivery_no)))
        )
    ) AS cells
    LEFT JOIN {{valid_codes}} AS codes ON codes.column_name = cells.column_name AND code = value
    GROUP BY ALL
)
SELECT file_name, delivery_no, 'in_set' AS rule, column_name, unlisted = 0 AS success, row_count,
       unlisted AS unexpected_count
FROM counts WHERE column_name IN ('product', 'region', 'state')
UNION ALL
SELECT file_name, delivery_no, 'not_null', column_name, missing = 0, row_count, missing
FROM counts
WHERE column_name IN ('region', 'state', 'city', 'station_name', 'station_id', 'postal_code',
                      'product', 'collected_on', 'sale_price', 'brand')
UNION ALL
SELECT file_name, delivery_no, 'row_count', NULL, count(*) BETWEEN 100000 AND 1000000, count(*),
       NULL
FROM raw GROUP BY file_name, delivery_no
