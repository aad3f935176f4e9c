SELECT * REPLACE (success AS batch_success) FROM {{check_bronze_suite}} WHERE rule = 'row_count'
