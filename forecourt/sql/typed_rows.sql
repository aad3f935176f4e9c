-- The bronze rows with their date and prices parsed.
SELECT * EXCLUDE (delivery_no, received_at) FROM {{typed_observations}} WHERE delivery_no IS NULL
