-- The deliveries with their date and prices parsed.
SELECT * EXCLUDE (file_name) FROM {{typed_observations}} WHERE delivery_no IS NOT NULL
