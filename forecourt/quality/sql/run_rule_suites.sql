WITH cells AS (
    SELECT file_name, column_name, value, count(*) AS n,
           CASE WHEN regexp_full_match(value, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')
                THEN replace(value, ',', '.')::DOUBLE END AS price
    FROM {{raw_cells}}
    GROUP BY file_name, column_name, value
), violations AS (
    SELECT file_name, rule_id, coalesce(sum(n) FILTER (CASE rule
               WHEN 'not_null' THEN value IS NULL
               WHEN 'in_set' THEN value IS NOT NULL AND list_contains(allowed, value) IS NOT TRUE
               ELSE value IS NOT NULL AND (price IS NULL OR price < min_value OR price > max_value)
           END), 0)::BIGINT AS unexpected_count
    FROM cells JOIN quality_rules USING (column_name)
    WHERE rule IN ('not_null', 'in_set', 'price_range')
    GROUP BY ALL
), outcomes AS (
    SELECT file_name, rule_id, suite,
           CASE WHEN rule = 'row_count'
                THEN (row_count < min_value OR row_count > max_value) IS NOT TRUE
                ELSE (unexpected_count = 0) IS TRUE END AS success,
           row_count, unexpected_count
    FROM (
        SELECT file_name, count(*) AS row_count,
               unnest((SELECT list(rule_id) FROM quality_rules)) AS rule_id
        FROM survey_rows GROUP BY file_name
    )
    JOIN quality_rules USING (rule_id)
    LEFT JOIN violations USING (file_name, rule_id)
)
SELECT *, bool_and(success) OVER (PARTITION BY file_name, suite) AS suite_success FROM outcomes
