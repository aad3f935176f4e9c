SELECT * REPLACE (bool_and(success) OVER (PARTITION BY file_name) AS batch_success)
FROM {{check_bronze_suite}} WHERE rule = 'in_set'
