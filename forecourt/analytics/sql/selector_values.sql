SELECT 'product' AS selector, product AS choice FROM survey_rows
UNION
SELECT 'brand', brand FROM survey_rows
