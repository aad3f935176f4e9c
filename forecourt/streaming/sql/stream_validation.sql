SELECT * EXCLUDE (file_name) FROM {{row_rule_outcomes}} WHERE delivery_no IS NOT NULL
