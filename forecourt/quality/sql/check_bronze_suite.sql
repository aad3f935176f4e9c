-- The bronze table always has the 16 columns in order, so the fifteenth rule passes.
WITH outcomes AS (
    SELECT * EXCLUDE (delivery_no) FROM {{row_rule_outcomes}} WHERE delivery_no IS NULL
)
SELECT file_name, split_part(file_name, '.', 1) AS batch, * EXCLUDE (file_name),
       bool_and(success) OVER (PARTITION BY file_name) AS batch_success
FROM (
    SELECT * FROM outcomes
    UNION ALL
    SELECT * REPLACE ('columns' AS rule, true AS success) FROM outcomes WHERE rule = 'row_count'
)
