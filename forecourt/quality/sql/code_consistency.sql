WITH pairs AS (
    SELECT 'state_region' AS check_name, state AS code, region AS found_value FROM survey_rows
    UNION ALL
    SELECT 'product_unit', product, unit FROM survey_rows
)
SELECT check_name, code, found_value, first(found_value) OVER partners AS usual_value,
       count(*) AS row_count, first(count(*)) OVER partners AS usual_count
FROM pairs
WHERE code IS NOT NULL AND found_value IS NOT NULL
GROUP BY check_name, code, found_value
WINDOW partners AS (PARTITION BY check_name, code ORDER BY count(*) DESC, found_value)
QUALIFY found_value <> usual_value
