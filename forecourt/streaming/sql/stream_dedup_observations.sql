SELECT DISTINCT * EXCLUDE (delivery_no, received_at) FROM survey_updates
